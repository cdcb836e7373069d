"""Row-by-row reference implementations in plain Python, used to verify the distributed versions."""

import re
from collections import defaultdict

LIMITS = {"username": 50, "email": 100, "first_name": 50, "last_name": 50}


def username(first_name, last_name):
    joined = "_".join(name for name in (first_name, last_name) if name is not None)
    unaccented = joined.translate(
        str.maketrans("áčćďđéěèíìňóôřŕšśťúůüýžź", "accddeeeiinoorrsstuuuyzz")
    )
    return re.sub(r"[ \t\n\v\f\r]+", "_", unaccented.lower())


def get_stored_keys(row):
    """Return an input row's username and email as the users table would store them, or None if the row is invalid."""
    values = {**row, "username": username(row["first_name"], row["last_name"])}
    too_long = any(
        len((values[name] or "").rstrip(" ")) > limit for name, limit in LIMITS.items()
    )
    return (
        None
        if too_long or row["email"] is None
        else (values["username"], row["email"][:100])
    )


def insert_one_by_one(people, users):
    usernames = {user["username"] for user in users}
    emails = {user["email"] for user in users}
    inserted = []
    for row in sorted(people, key=lambda row: row["row_id"]):
        keys = get_stored_keys(row)
        if keys and keys[0] not in usernames and keys[1] not in emails:
            usernames.add(keys[0])
            emails.add(keys[1])
            inserted.append((row["row_id"], *keys))
    return inserted


def append_file_by_file(people, users):
    """Simulate one atomic append per file and return its name, rows read, rows written, exit code and new user count."""
    existing_keys = [
        {user["username"] for user in users},
        {user["email"] for user in users},
    ]
    keys_by_file = defaultdict(list)
    for row in sorted(people, key=lambda row: row["row_id"]):
        keys_by_file[row["file_name"]].append(get_stored_keys(row))
    report, user_count = [], len(users)
    for file_name, rows in keys_by_file.items():
        accepted = all(rows) and all(
            len({row[k] for row in rows} - existing_keys[k]) == len(rows)
            for k in (0, 1)
        )
        if accepted:
            user_count += len(rows)
            for k in (0, 1):
                existing_keys[k].update(row[k] for row in rows)
        report.append(
            (
                file_name,
                len(rows),
                len(rows) if accepted else 0,
                0 if accepted else 1,
                user_count,
            )
        )
    return report


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    labels = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in labels:
                labels[node] = start
                frontier += neighbours[node]
    return labels


def simulate_email_changes(users, requests):
    """Apply email changes iteratively until none of the remaining requested addresses is available."""
    email_by_user = {user["id"]: user["email"] for user in users}
    requested_emails = {}
    for request in sorted(
        requests, key=lambda request: (request["changed_at"], request["change_id"])
    ):
        user_id, value = request["user_id"], request["new_value"]
        is_valid = value is not None and len(value.rstrip(" ")) <= 100
        if request["column_name"] == "email" and user_id in email_by_user and is_valid:
            requested_emails.pop(user_id, None)
            requested_emails[user_id] = value[:100]

    results, pending_changes = {}, {}
    for user_id, email in requested_emails.items():
        if email_by_user[user_id] == email:
            results[user_id] = ("unchanged", None)
        elif pending_changes.setdefault(email, user_id) != user_id:
            results[user_id] = ("lost", None)
    iteration = 0
    while available_emails := pending_changes.keys() - email_by_user.values():
        iteration += 1
        for email in available_emails:
            user_id = pending_changes.pop(email)
            email_by_user[user_id], results[user_id] = email, ("applied", iteration)
    return [
        (user_id, email, *results.get(user_id, ("blocked", None)))
        for user_id, email in requested_emails.items()
    ]


def parse_csv_line(line):
    """Return the unquoted fields of a CSV line, or None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
