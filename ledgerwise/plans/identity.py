"""Who is who among applicants and consumers, for the customer-identification programme."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.groups import smallest_in_group
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

DUPLICATE_COLUMNS = "consumer_id bigint, other_id bigint, name_edits int, date_digits int"
IDENTITY_GROUP_COLUMNS = "customer_ref string, group_id string, customers bigint, tax_numbers bigint"


def tax_number(tax_id: Column) -> Column:
    """The nine digits of a tax number; NULL for other lengths and for fillers such as 999-99-9999."""
    digits = F.regexp_replace(tax_id, "[^0-9]", "")
    return F.when((F.length(digits) == 9) & (digits != F.repeat(F.left(digits, F.lit(1)), F.lit(9))), digits)


def applicant_identity_groups(applications: DataFrame) -> DataFrame:
    """Every applicant with the group of applicants that shared tax numbers connect.

    Applicants of one number are each linked to its smallest customer reference, so a number that very
    many share costs a link per applicant.
    """
    held = applications.select("customer_ref", tax_number(F.col("tax_id")).alias("tax")).distinct()
    numbered = held.filter(F.col("tax").isNotNull())
    first = numbered.groupBy("tax").agg(F.min("customer_ref").alias("first_ref"))
    groups = smallest_in_group(numbered.join(first, "tax"), "customer_ref", "first_ref")
    named = (
        held.join(groups, held["customer_ref"] == groups["key"], "left")
        .select("customer_ref", "tax", F.coalesce("group", "customer_ref").alias("group_id"))
    )
    sizes = named.groupBy("group_id").agg(
        F.count_distinct("customer_ref").alias("customers"), F.count_distinct("tax").alias("tax_numbers")
    )
    return conform(named.select("customer_ref", "group_id").distinct().join(sizes, "group_id"), IDENTITY_GROUP_COLUMNS)


def _segments(length: Column) -> list[tuple[Column, Column]]:
    """(start, length) of the three parts of a name of ``length`` letters, as even as possible."""
    sizes = [F.floor((length + part) / 3).cast("int") for part in range(3)]
    return [(F.lit(0), sizes[0]), (sizes[0], sizes[1]), (sizes[0] + sizes[1], sizes[2])]


def _name_parts(probing: bool) -> Column:
    """Parts of a consumer's name under which it is filed, or with ``probing`` those to look for.

    Two edits leave one of a name's three parts whole, moved by no more letters than there are edits on either side of
    it (``part`` before it at most, 2 - ``part`` after it); the names looked for are as long or up to two letters longer.
    Names of several lengths often have a part in common, which then counts once.
    """
    name, size = F.col("name"), F.length("name")
    parts = []
    for longer in range(3 if probing else 1):
        for part, (start, letters) in enumerate(_segments(size + longer)):
            moves = range(max(-part, part - 2 - longer), min(part, 2 - part - longer) + 1) if probing else [0]
            for move in moves:
                at = start + move
                text = F.when((at >= 0) & (at + letters <= size), F.substr(name, at + 1, letters))
                parts.append(F.concat(F.lit(f"{part}/"), text))
    return F.array_distinct(F.array_compact(F.array(*parts)))


def in_blocks(people: DataFrame, probing: bool) -> DataFrame:
    """A row per ``block`` under which a consumer is filed, or with ``probing`` sought.

    A block is a part of the name with a half of the birth date: one wrong digit leaves the other half right.
    Blocks are hashes, which are shorter; chance matches fail the comparison like any others.
    """
    halves = F.substring("born", 1, 5), F.substring("born", 6, 3)
    parts = people.withColumn("part", F.explode(_name_parts(probing)))
    return parts.withColumn("block", F.explode(F.array(*[F.xxhash64("part", half) for half in halves]))).drop("part")


def duplicate_consumers(consumers: DataFrame) -> DataFrame:
    """Pairs of consumers whose names are at most two edits and whose birth dates at most one digit apart.

    Consumers are compared only where they share a block, and every such pair shares one.  A consumer is filed under
    six blocks and sought under about 15, which Spark's size estimate leaves out, so the join is told to sort and merge:
    a broadcast would send all those rows through the driver.
    """
    letters = F.regexp_replace(F.lower(F.concat(F.coalesce("given_names", F.lit("")), F.coalesce("surname", F.lit("")))), r"[^\p{L}]", "")
    people = consumers.select("consumer_id", letters.alias("name"), F.date_format("date_of_birth", "yyyyMMdd").alias("born")).filter(
        (F.col("name") != "") & F.col("born").isNotNull()
    )
    filed = in_blocks(people, probing=False)
    sought = in_blocks(people, probing=True).withColumnsRenamed({c: f"{c}_2" for c in people.columns})
    # Names of equal length meet both ways round.
    longer = F.length("name") - F.length("name_2")
    once = (longer > 0) | ((longer == 0) & (F.col("consumer_id") < F.col("consumer_id_2")))
    pairs = (
        filed.join(sought.hint("merge"), "block")
        .filter((F.col("consumer_id") != F.col("consumer_id_2")) & once)
        # Dates are equally long, so one edit is one other digit.
        .withColumn("date_digits", F.levenshtein("born", "born_2", 1))
        .filter(F.col("date_digits") >= 0)
        .withColumn("name_edits", F.levenshtein("name", "name_2", 2))
        .filter(F.col("name_edits") >= 0)
        .select(
            F.least("consumer_id", "consumer_id_2").alias("consumer_id"), F.greatest("consumer_id", "consumer_id_2").alias("other_id"), "name_edits", "date_digits"
        )
    )
    return conform(pairs, DUPLICATE_COLUMNS).distinct()


def duplicate_consumers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_consumers(Tables(spark, source_dir).consumers)


def applicant_identity_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return applicant_identity_groups(Tables(spark, source_dir).applications)


APPLICANT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE held AS (
  SELECT DISTINCT customer_ref, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits FROM applications),
numbered AS (SELECT customer_ref, digits FROM held WHERE length(digits) = 9 AND digits <> repeat(left(digits, 1), 9)),
reached AS (
  SELECT DISTINCT customer_ref, customer_ref AS other FROM held
  UNION
  SELECT r.customer_ref, b.customer_ref
  FROM reached r JOIN numbered a ON r.other = a.customer_ref JOIN numbered b ON a.digits = b.digits),
labelled AS (SELECT customer_ref, min(other) AS group_id FROM reached GROUP BY customer_ref)
SELECT l.customer_ref, l.group_id, s.customers, s.tax_numbers
FROM labelled l JOIN (
  SELECT g.group_id, count(DISTINCT g.customer_ref) AS customers, count(DISTINCT n.digits) AS tax_numbers
  FROM labelled g LEFT JOIN numbered n ON g.customer_ref = n.customer_ref GROUP BY g.group_id) s ON l.group_id = s.group_id
"""

_DIGITS = " + ".join(f"CAST(substr(a.born, {i}, 1) <> substr(b.born, {i}, 1) AS INTEGER)" for i in range(1, 9))

DUPLICATE_CONSUMERS_SQL = f"""
WITH people AS (
  SELECT consumer_id, strftime(date_of_birth, '%Y%m%d') AS born,
         regexp_replace(lower(coalesce(given_names, '') || coalesce(surname, '')), '[^\\p{{L}}]', '', 'g') AS name
  FROM consumers WHERE date_of_birth IS NOT NULL)
SELECT a.consumer_id, b.consumer_id AS other_id, CAST(levenshtein(a.name, b.name) AS INTEGER) AS name_edits, {_DIGITS} AS date_digits
FROM people a JOIN people b ON a.consumer_id < b.consumer_id
WHERE a.name <> '' AND b.name <> '' AND {_DIGITS} <= 1 AND levenshtein(a.name, b.name) <= 2
"""
