"""Tracker issues: link keys, flattened issue rows, indexable sections and plan documents.

Fields come out of the stored API payload with one ``from_json`` pass; only
the rich-text description tree, whose depth is unbounded, is flattened by a
small Arrow-batched Python helper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.pyhelpers import description_text_col
from quarry.functions.text import col_or_name, ustrip
from quarry.operators.collection import pick_per_key

PAYLOAD_SCHEMA = (
    "struct<key:string, fields:struct<summary:string, status:struct<name:string>, "
    "assignee:struct<displayName:string>, reporter:struct<displayName:string>>>"
)

# An issue key after a slash, ended by a slash, query, fragment or the end.
ISSUE_KEY = "(?U)/([A-Z0-9]+-\\d+)(?=[/?#]|$)"

# Acceptance-criteria marker: "acceptance criteria" or "ac", any case, then ':' or white space.
AC_MARKER = "(?isU)\\b(?:acceptance\\s*criteria|ac)[:\\s]+(.*)"


def issue_key(url) -> Column:
    u = col_or_name(url)
    return F.when(u.rlike(ISSUE_KEY), F.regexp_extract(u, ISSUE_KEY, 1))


def clean_url(url) -> Column:
    """The URL up to, not including, the first ``?``."""
    return F.substring_index(col_or_name(url), "?", 1)


def url_keys(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "ticket_id", issue_key("issue_url").alias("issue_key"), clean_url("issue_url").alias("clean_url")
    )


def acceptance_criteria(description) -> Column:
    d = col_or_name(description)
    return F.when(d.rlike(AC_MARKER), ustrip(F.regexp_extract(d, AC_MARKER, 1))).otherwise(F.lit(""))


def flatten(tickets: DataFrame) -> DataFrame:
    """One issue row per successful fetch whose payload has a ``fields`` object."""
    p = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    has_fields = F.json_object_keys(F.get_json_object("payload", "$.fields")).isNotNull()
    ok = tickets.where((F.col("http_status") == 200) & has_fields).withColumn("p", p)
    issues = ok.select(
        "ticket_id",
        "fetched_at",
        "payload",
        F.col("p.key").alias("key"),
        F.coalesce(F.col("p.fields.summary"), F.lit("")).alias("title"),
        description_text_col(F.col("payload")).alias("description"),
        F.col("p.fields.status.name").alias("status"),
        F.col("p.fields.assignee.displayName").alias("assignee"),
        F.col("p.fields.reporter.displayName").alias("reporter"),
    )
    return issues.withColumn("acceptance_criteria", acceptance_criteria("description"))


ISSUE_COLUMNS = ["ticket_id", "key", "title", "description", "acceptance_criteria", "status", "assignee", "reporter"]


def latest_issues(issues: DataFrame) -> DataFrame:
    """Per issue key, the fetch with the latest ``fetched_at``, then greatest ``ticket_id``."""
    return pick_per_key(issues.where(F.col("key").isNotNull()), "key", ["fetched_at", "ticket_id"])


def sections(issues: DataFrame) -> DataFrame:
    """Four documents per issue: summary, description, acceptance criteria and raw record."""
    key = F.col("key")
    head = F.concat(F.lit("["), key, F.lit("] "))
    summary = F.concat(
        head, F.col("title"),
        F.lit("\nStatus: "), F.coalesce("status", F.lit("Unknown")),
        F.lit("\nAssignee: "), F.coalesce("assignee", F.lit("Unassigned")),
        F.lit("\nReporter: "), F.coalesce("reporter", F.lit("Unknown")),
    )
    ac = F.when(F.col("acceptance_criteria") == "", F.lit("N/A")).otherwise(F.col("acceptance_criteria"))
    docs = F.array(
        F.struct(F.lit("summary").alias("section"), summary.alias("text")),
        F.struct(F.lit("description").alias("section"), F.concat(head, F.lit("Description:\n"), F.col("description")).alias("text")),
        F.struct(F.lit("acceptance_criteria").alias("section"), F.concat(head, F.lit("Acceptance Criteria:\n"), ac).alias("text")),
        F.struct(F.lit("raw").alias("section"), F.concat(head, F.lit("Raw JSON:\n"), F.col("payload")).alias("text")),
    )
    out = issues.select("key", F.explode(docs).alias("d"))
    return out.select(
        F.concat(F.lit("jira://"), key, F.lit("#"), F.col("d.section")).alias("source"),
        "key",
        F.col("d.section").alias("section"),
        F.col("d.text").alias("text"),
    )


NEXT_STEPS = """## Next Steps
1. Check the spec against the retrieved context and settle open questions.
2. Break the work into small changes, each with a test.
3. Make the changes on the branch and ask for a review."""


def plans(issues: DataFrame) -> DataFrame:
    """The plan document of each issue, from its ``title``, ``description`` and ``sources``, nearest first."""
    spec = F.concat("title", F.lit("\n\n"), "description")
    nearest = F.regexp_extract(F.get("sources", F.lit(0)), "^jira://([^#]*)#", 1)
    rows = issues.select("key", spec.alias("spec"), "sources", F.coalesce(nearest, F.lit("TASK")).alias("plan_key"))
    head = F.array(F.concat(F.lit("# Plan for "), "plan_key"), F.lit(""), F.lit("## Spec"), F.col("spec"), F.lit(""), F.lit("## Retrieved Context"))
    listed = F.transform("sources", lambda s: F.concat(F.lit("- "), s))
    return rows.select(
        "*",
        F.concat(F.lit("auto/"), "plan_key").alias("branch"),
        F.concat(F.lit("docs/jira/"), "plan_key", F.lit("-plan.md")).alias("path"),
        F.array_join(F.concat(head, listed, F.array(F.lit(""), F.lit(NEXT_STEPS))), "\n").alias("content"),
    )
