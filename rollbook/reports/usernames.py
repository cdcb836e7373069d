"""Username quality reports: unmapped characters, collisions and near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    conv,
    count,
    count_distinct,
    encode,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    struct,
    when,
    xxhash64,
)

from rollbook.functions import names
from rollbook.functions.values import exceeds_length
from rollbook.operators.constraints import TOO_LONG
from rollbook.operators.keys import distinct_keys_with_flag, skew_aware_join
from rollbook.operators.transform import with_username
from rollbook.schema import USERS


def compare_name_normalizations(people_df: DataFrame) -> DataFrame:
    """Apply each normalization rule independently to every distinct first or last name."""
    return (
        people_df.select(explode(array("first_name", "last_name")).alias("raw_name"))
        .where(col("raw_name").isNotNull())
        .groupBy("raw_name")
        .agg(count("*").alias("occurrences"))
        .withColumns(
            {
                "lowered": names.lowercase("raw_name"),
                "folded": names.fold_accents("raw_name"),
                "folded_lower_first": names.fold_accents_lower_first("raw_name"),
                "underscored": names.collapse_whitespace("raw_name"),
            }
        )
    )


def compare_username_rules(people_df: DataFrame) -> DataFrame:
    """Return the rows for which the two rules generate different usernames."""
    return (
        with_username(people_df.select("row_id", "first_name", "last_name"))
        .withColumn("username_lower_first", names.username_lower_first())
        .where(~col("username").eqNullSafe(col("username_lower_first")))
    )


def find_unmapped_characters(people_df: DataFrame) -> DataFrame:
    """Count occurrences of each code point other than ``a-z``, ``0-9`` and ``_`` in generated usernames."""
    usernames_df = (
        with_username(people_df)
        .groupBy("username")
        .agg(count("*").alias("rows"), F.min("row_id").alias("first_row_id"))
        .withColumn("leftover", regexp_replace("username", "[a-z0-9_]+", ""))
    )
    characters = array_distinct(regexp_extract_all("leftover", lit("(?s)."), 0))
    occurrences_per_username = length("leftover") - length(
        replace("leftover", "character")
    )
    code_point = conv(F.hex(encode("character", "UTF-32")), 16, 10).cast("int")
    return (
        usernames_df.withColumn("character", explode(characters))
        .groupBy(code_point.alias("code_point"))
        .agg(
            F.sum(col("rows") * occurrences_per_username).alias("occurrences"),
            F.sum("rows").alias("row_count"),
            count("*").alias("username_count"),
            F.min("first_row_id").alias("first_row_id"),
        )
    )


def find_username_collisions(people_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Find usernames shared by multiple normalized emails, with the ID of the existing account, if any."""
    normalized_email = nullif(names.normalize_email("email"), lit(""))
    username_stats_df = (
        with_username(people_df)
        .groupBy("username")
        .agg(
            count("*").alias("row_count"),
            count_distinct(normalized_email).alias("email_count"),
            count_distinct(struct("first_name", "last_name")).alias("spelling_count"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    existing_df = users_df.groupBy("username").agg(F.min("id").alias("user_id"))
    return username_stats_df.where(col("email_count") > 1).join(
        existing_df, "username", "left"
    )


def plan_username_rebuild(
    users_df: DataFrame, rule: names.UsernameRule = names.username_lower_first
) -> DataFrame:
    """Return users whose username would change under ``rule``, and whether each rename satisfies the constraints."""
    planned_df = users_df.select(
        "id", "username", rule("first_name", "last_name").alias("new_username")
    )
    renames_df = planned_df.where(~col("new_username").eqNullSafe(col("username")))
    existing_df = distinct_keys_with_flag(
        users_df.select(col("username").alias("new_username")), "new_username", "taken"
    )
    conflicts_df = (
        renames_df.groupBy("new_username")
        .count()
        .join(existing_df, "new_username", "left")
        .where(col("taken") | (col("count") > 1))
    )
    verdict = (
        when(col("new_username").isNull(), "no_name")
        .when(exceeds_length("new_username", USERS.limits["username"]), TOO_LONG)
        .when(col("taken"), "taken")
        .when(col("count") > 1, "contested")
        .otherwise("rename")
    )
    return skew_aware_join(renames_df, conflicts_df, ["new_username"]).select(
        *planned_df.columns, verdict.alias("verdict")
    )


def find_near_duplicates(users_df: DataFrame) -> DataFrame:
    """Find all account pairs whose usernames have a Levenshtein distance of 1.

    Uses symmetric delete blocking: such names match after deleting the same position from both, or one character
    from the longer. Each name and its single-deletion variants are hashed, and only names sharing a hash are compared.
    """
    usernames_df = users_df.groupBy("username").agg(F.min("id").alias("id"))
    delete_pos = col("gap")
    variant = when(delete_pos == 0, col("username")).otherwise(
        overlay("username", lit(""), delete_pos, 1)
    )
    variants_df = (
        usernames_df.select(
            "id", "username", explode(sequence(lit(0), length("username"))).alias("gap")
        )
        .select("id", "gap", xxhash64(variant).alias("variant"))
        .hint("merge")
    )
    is_substitution = (col("a.gap") == col("b.gap")) & (col("a.id") < col("b.id"))
    is_insertion = (least("a.gap", "b.gap") == 0) & (col("a.gap") < col("b.gap"))
    pairs_df = (
        variants_df.alias("a")
        .join(
            variants_df.alias("b"),
            (col("a.variant") == col("b.variant")) & (is_substitution | is_insertion),
        )
        .select(col("a.id").alias("a"), col("b.id").alias("b"))
        .distinct()
    )

    accounts_df = skew_aware_join(
        users_df.select("username", struct("id", "username").alias("account")),
        usernames_df,
        ["username"],
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            accounts_df.select(
                col("id").alias(side), col("account").alias(f"account_{side}")
            ),
            side,
        )
    left = least("account_a", "account_b")
    right = greatest("account_a", "account_b")
    return pairs_df.where(
        levenshtein("account_a.username", "account_b.username", 1) == 1
    ).select(
        left["id"].alias("left_id"),
        right["id"].alias("right_id"),
        left["username"].alias("left_username"),
        right["username"].alias("right_username"),
        when(length(left["username"]) == length(right["username"]), "replace")
        .otherwise("insert")
        .alias("edit_kind"),
    )
