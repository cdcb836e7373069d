"""Source feed reports: data profiling, delivery timeliness and change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    count_if,
    explode,
    greatest,
    lag,
    length,
    lit,
    min_by,
    nullif,
    octet_length,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.functions.csv_fields import is_blank
from rollbook.functions.names import normalize_for_matching
from rollbook.functions.times import is_late_arrival, format_run_timestamp
from rollbook.functions.values import differing_fields
from rollbook.operators.keys import last_per_key, skew_aware_join
from rollbook.operators.ordering import (
    OrderedGroups,
    group_lead,
    group_lag,
    running_sum,
)
from rollbook.schema import CONTACT_COLUMNS, PERSON_COLUMNS
from rollbook.scratch import materialize


def profile_columns(
    people_df: DataFrame, columns: Sequence[str] = PERSON_COLUMNS
) -> DataFrame:
    """Compute exact counts and min/max lengths for each string column per delivery date."""
    value, frequency = col("value"), col("count")

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, frequency)))

    return (
        people_df.unpivot("delivery_date", list(columns), "column_name", "value")
        .groupBy("delivery_date", "column_name", "value")
        .count()
        .groupBy("delivery_date", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(is_blank(value)).alias("blank_count"),
            count(value).alias("distinct_count"),
            count_rows_where(octet_length(value) > length(value)).alias(
                "non_ascii_count"
            ),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
        )
    )


def add_arrival_timestamps(manifest_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return each file in the manifest with its row count and formatted arrival timestamp from ``listing_df``."""
    arrivals_df = listing_df.select(
        "file_name", format_run_timestamp(col("arrived_at")).alias("arrival_stamp")
    )
    return manifest_df.select("file_name", "row_count").join(
        arrivals_df, "file_name", "left"
    )


def build_delivery_calendar(listing_df: DataFrame, people_df: DataFrame) -> DataFrame:
    """Return the delivery status (missing, empty, late or ok) for every date in the file listing's range."""
    deliveries_df = (
        listing_df.join(people_df.groupBy("file_name").count(), "file_name", "left")
        .groupBy("delivery_date")
        .agg(
            count("*").alias("file_count"),
            count_if(is_late_arrival()).alias("late_files"),
            F.sum("count").alias("row_count"),
        )
    )
    dates_df = listing_df.select(
        explode(sequence(F.min("delivery_date"), F.max("delivery_date"))).alias(
            "delivery_date"
        )
    )
    status = (
        when(col("file_count") == 0, "missing")
        .when(col("row_count") == 0, "empty")
        .when(col("late_files") == col("file_count"), "late")
        .otherwise("ok")
    )
    return (
        dates_df.join(deliveries_df, "delivery_date", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def build_change_feed(people_df: DataFrame) -> DataFrame:
    """Build a daily change feed of new and changed records, keyed by email.

    Rows are first deduplicated to the latest per email and day, which bounds each window partition by the day count.
    """
    attributes = [name for name in PERSON_COLUMNS if name != "email"]
    source_df = people_df.where(col("email") != "").select(
        "email", "delivery_date", "row_id", *attributes
    )
    current = struct("delivery_date", *attributes)
    previous = col("before")
    return (
        last_per_key(source_df, ["email", "delivery_date"], "row_id")
        .withColumn(
            "before",
            lag(current).over(Window.partitionBy("email").orderBy("delivery_date")),
        )
        .select(
            "email",
            "delivery_date",
            "row_id",
            when(previous.isNull(), "new").otherwise("changed").alias("change_type"),
            previous["delivery_date"].alias("previous_date"),
            when(
                previous.isNotNull(), differing_fields(current, previous, attributes)
            ).alias("changed_columns"),
        )
        .where(~col("changed_columns").eqNullSafe(""))
    )


def find_resent_files(people_df: DataFrame) -> DataFrame:
    """For each file, count the rows already seen in earlier files and identify the file it duplicates, if any.

    Rows are hashed with SHA-256 and the digests are summed into an order-independent file fingerprint,
    which avoids pairwise file comparisons.
    """
    digests_df = people_df.select(
        "file_name",
        "row_id",
        sha2(to_json(array(*PERSON_COLUMNS)), 256).alias("digest"),
    )
    digest_chunks = [
        conv(substring("digest", start, 15), 16, 10).cast("decimal(28,0)")
        for start in (1, 16, 31)
    ]
    fingerprint = array(*(F.sum(chunk) for chunk in digest_chunks))
    files_df = digests_df.groupBy("file_name").agg(
        F.min("row_id").alias("place"),
        count("*").alias("row_count"),
        fingerprint.alias("fingerprint"),
    )
    files_df = materialize(files_df, "files")

    new_row_counts_df = (
        skew_aware_join(
            digests_df, files_df.select("file_name", "place"), ["file_name"], "inner"
        )
        .groupBy(unhex("digest").alias("content"), "place")
        .count()
        .groupBy("content")
        .agg(F.min("place").alias("place"), min_by("count", "place").alias("count"))
        .groupBy("place")
        .agg(F.sum("count").alias("new_rows"))
    )
    originals_df = files_df.groupBy("row_count", "fingerprint").agg(
        min_by("file_name", "place").alias("original")
    )
    return (
        skew_aware_join(files_df, originals_df, ["row_count", "fingerprint"])
        .join(new_row_counts_df, "place", "left")
        .select(
            "file_name",
            "row_count",
            (col("row_count") - zeroifnull("new_rows")).alias("seen_rows"),
            nullif("original", "file_name").alias("copy_of"),
        )
    )


def find_shifted_emails(people_df: DataFrame) -> DataFrame:
    """Find row ranges in each file where the email column is shifted up or down by one row.

    These rows pass validation, so they would be loaded with the wrong email. A row is flagged when its
    email matches an adjacent row's name better than its own. A range continues across rows that match no
    name and across consecutive duplicate names, and ends at any other row that best matches its own name.
    A range needs at least two distinct emails, since a single one may just be a shared household address.
    ``row_count`` is the number of flagged rows in the range.
    """
    name = struct(
        normalize_for_matching("first_name").alias("first"),
        normalize_for_matching("last_name").alias("last"),
    )
    normalized_df = people_df.select(
        "file_name",
        "row_id",
        name.alias("own"),
        normalize_for_matching("email").alias("email"),
    )
    ordered_rows = OrderedGroups.of(
        materialize(normalized_df, "spellings"), ["file_name"], ["row_id"]
    )
    ordered_rows = ordered_rows.with_columns(
        before=group_lag(col("own")), after=group_lead(col("own"))
    )

    own_score, prev_score, next_score = (
        sum(
            col("email").contains(col(column)[part]).eqNullSafe(True).cast("int")
            for part in ("first", "last")
        )
        for column in ("own", "before", "after")
    )
    email_owner = when(
        prev_score > greatest(own_score, next_score), "previous_row"
    ).when(next_score > greatest(own_score, prev_score), "next_row")
    is_adjacent_duplicate = col("own").eqNullSafe(col("before")) | col(
        "own"
    ).eqNullSafe(col("after"))
    is_range_boundary = ~is_adjacent_duplicate & (
        own_score > greatest(prev_score, next_score)
    )
    segmented_rows = ordered_rows.where(
        email_owner.isNotNull() | is_range_boundary
    ).with_columns(stretch=running_sum(is_range_boundary.cast("int")))
    return (
        segmented_rows.rows.where(email_owner.isNotNull())
        .groupBy("file_name", "stretch", email_owner.alias("email_of"))
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            count("*").alias("row_count"),
            (F.min("email") != F.max("email")).alias("several_addresses"),
        )
        .where("several_addresses")
        .select("file_name", "first_row_id", "last_row_id", "row_count", "email_of")
    )


def sample_per_file(
    people_df: DataFrame, sample_size: int = 25, seed: int = 42
) -> DataFrame:
    """Deterministically sample up to ``sample_size`` rows per file using a seeded hash of ``row_id``.

    Spark applies the limit in each task before the shuffle, so only the top-ranked rows of a large file are shuffled.
    """
    sample_window = Window.partitionBy("file_name").orderBy(
        xxhash64("row_id", lit(seed)), "row_id"
    )
    row_counts_df = people_df.groupBy("file_name").agg(count("*").alias("file_rows"))
    sampled_df = people_df.withColumn("draw", row_number().over(sample_window)).where(
        col("draw") <= sample_size
    )
    return sampled_df.join(row_counts_df, "file_name").select(
        "row_id", "file_name", *CONTACT_COLUMNS, "file_rows"
    )
