"""Jobs over published first-name counts (``name_counts``).

The table is the largest input and is skewed: one jurisdiction holds about
a tenth of the rows and name popularity is Zipf-like.  Every job therefore
aggregates partially before it shuffles, and Python folding (Unicode
normalisation) runs only over distinct names after a first JVM-side
aggregate, never over raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.folding import fold_label, fold_name, fold_value
from tallyline.functions.parsing import is_year4, parse_births, parse_int_or_default
from tallyline.operators.latest import count_copies, drop_copies
from tallyline.operators.relational import count_by, filter_equals
from tallyline.operators.topk import top_k_per_group
from tallyline.plans.common import (
    latest_valid_names,
    name_rule,
    typed_name_rows,
)
from tallyline.sources.schemas import NAME_KEY
from tallyline.sources.tables import read_table

# The four full ethnicity labels that truncated and re-cased labels map onto.
FULL_ETHNICITIES = (
    "HISPANIC",
    "WHITE NON HISPANIC",
    "BLACK NON HISPANIC",
    "ASIAN AND PACIFIC ISLANDER",
)

DEFAULT_AS_OF = dt.datetime(2015, 1, 1, 0, 0, 0)


def _names(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "name_counts", columns)


def _with_folded_name(grouped: DataFrame) -> DataFrame:
    """Add ``name``, the folded ``first_name``, to rows already grouped by it; drop names that fold to nothing."""
    return grouped.withColumn("name", fold_name("first_name")).where(F.col("name") != "")


# ---------------------------------------------------------------- row counts


def name_frequency_all_ethnicities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[ethnicity, first_name, n]``: rows per exact label and name, every label at once."""
    names = _names(spark, tables_dir, ["ethnicity", "first_name"])
    return count_by(names, ["ethnicity", "first_name"], "n")


def name_frequency_by_area(
    spark: SparkSession, tables_dir: str, ethnicity: str = "HISPANIC"
) -> DataFrame:
    """``[area, first_name, n]``: rows per jurisdiction and name for one exact label.

    The capital district holds a large share of rows; counting combines
    partially per task, so that jurisdiction never arrives at one reducer
    as raw rows.
    """
    names = _names(spark, tables_dir, ["area", "ethnicity", "first_name"])
    return count_by(filter_equals(names, "ethnicity", ethnicity), ["area", "first_name"], "n")


def name_frequency_case_folded(
    spark: SparkSession, tables_dir: str, ethnicity: str = "HISPANIC"
) -> DataFrame:
    """``[name, n]``: rows per folded name among rows whose folded label matches.

    Folding is NFC, surrounding white space removed, upper-cased, for names
    and labels alike; names folding to empty text are left out.
    """
    names = _names(spark, tables_dir, ["ethnicity", "first_name"])
    pairs = count_by(names.where(F.col("first_name").isNotNull()), ["ethnicity", "first_name"], "c")
    kept = pairs.where(fold_name("ethnicity") == F.lit(fold_value(ethnicity)))
    return _with_folded_name(kept).groupBy("name").agg(F.sum("c").alias("n"))


def births_by_name(spark: SparkSession, tables_dir: str, ethnicity: str = "HISPANIC") -> DataFrame:
    """``[first_name, births, rows]``: births summed as published, per name, one exact label.

    Births are integer text; anything else counts 0.  Nothing is
    deduplicated: repeats and corrections are summed as they stand.
    """
    names = _names(spark, tables_dir, ["ethnicity", "first_name", "births"])
    kept = filter_equals(names, "ethnicity", ethnicity)
    return kept.groupBy("first_name").agg(
        F.sum(parse_int_or_default("births", 0).cast("bigint")).alias("births"),
        F.count(F.lit(1)).alias("rows"),
    )


def ethnicity_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[label, folded, rows, folded_rows]``: rows per exact label and per folded label."""
    names = _names(spark, tables_dir, ["ethnicity"])
    per_label = count_by(names, "ethnicity", "rows").select(
        F.col("ethnicity").alias("label"), fold_label("ethnicity").alias("folded"), "rows"
    )
    # One row per distinct label, so this window is as small as the label set.
    return per_label.withColumn("folded_rows", F.sum("rows").over(Window.partitionBy("folded")))


def harmonized_label(c) -> F.Column:
    """Map a label onto the full label it equals, or the only one it is a prefix of."""
    folded = fold_label(c)
    full = F.array(*[F.lit(x) for x in FULL_ETHNICITIES])
    matches = F.filter(full, lambda x: x.startswith(folded))
    return (
        F.when(F.array_contains(full, folded), folded)
        .when((folded != "") & (F.size(matches) == 1), F.element_at(matches, 1))
    )


def ethnicity_harmonized_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[year, ethnicity, rows]``: rows per year and harmonised label (null included)."""
    names = _names(spark, tables_dir, ["year", "ethnicity"]).where(is_year4("year"))
    per_label = count_by(names, ["year", "ethnicity"], "c")
    return (
        per_label.select(F.col("year").cast("int").alias("year"), harmonized_label("ethnicity").alias("ethnicity"), "c")
        .groupBy("year", "ethnicity")
        .agg(F.sum("c").alias("rows"))
    )


def duplicate_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows identical in all eight columns that occur at least twice, with ``copies``."""
    return count_copies(_names(spark, tables_dir)).where(F.col("copies") > 1)


def rows_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[area, name_rows, incident_rows, name_share]``: how rows spread over jurisdictions."""
    names = _names(spark, tables_dir, ["area"])
    incidents = read_table(spark, tables_dir, "incident_counts", ["area"])
    n = count_by(names, "area", "name_rows")
    i = count_by(incidents, "area", "incident_rows")
    # The grand total comes from the per-area counts, so the table is scanned once.
    total = n.select(F.sum("name_rows")).scalar()
    return (
        n.join(i, "area", "full")
        .select(
            "area",
            F.coalesce("name_rows", F.lit(0)).alias("name_rows"),
            F.coalesce("incident_rows", F.lit(0)).alias("incident_rows"),
        )
        .withColumn("name_share", F.try_divide(F.col("name_rows").cast("double"), total.cast("double")))
    )


def late_name_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows published on or after January 1 of year + 2, per area and data year."""
    names = _names(spark, tables_dir, ["area", "year", "published_at"]).where(is_year4("year"))
    year = F.col("year").cast("int")
    cutoff = F.make_timestamp_ntz(year + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    late = F.col("published_at") >= cutoff
    return (
        names.groupBy("area", year.alias("year"))
        .agg(
            F.count_if(late).alias("late_rows"),
            F.count(F.lit(1)).alias("all_rows"),
            F.min(F.when(late, F.col("published_at"))).alias("first_late"),
            F.max(F.when(late, F.col("published_at"))).alias("last_late"),
        )
        .where(F.col("late_rows") > 0)
    )


# ---------------------------------------------------------------- validation and versions


def load_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows, typed (year int, births bigint, rank int or null); exact repeats of a raw row are kept once."""
    return typed_name_rows(drop_copies(_names(spark, tables_dir)))


def name_counts_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid rows with their raw values and the first rule they fail (``reason``)."""
    names = _names(spark, tables_dir)
    return names.withColumn("reason", name_rule()).where(F.col("reason").isNotNull())


def write_name_counts(spark: SparkSession, tables_dir: str, out_dir: str, quarantine_dir: str) -> None:
    """Write valid rows partitioned by year and the quarantine; reruns replace both."""
    from tallyline.sources.writers import write_table

    write_table(load_name_counts(spark, tables_dir), out_dir, partition_by=["year"])
    write_table(name_counts_quarantine(spark, tables_dir), quarantine_dir)


def name_counts_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[rule, rows, example_year]``: invalid rows per first failed rule."""
    names = _names(spark, tables_dir, ["year", "first_name", "births"])
    return (
        names.select(name_rule().alias("rule"), "year")
        .where(F.col("rule").isNotNull())
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("year").alias("example_year"))
    )


def latest_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid row per natural key, computed directly from the table."""
    return latest_valid_names(_names(spark, tables_dir))


def upsert_name_counts(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    ledger: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Add the table to a stored target and return the latest valid row per natural key.

    The table is one batch of ``apply_name_count_batches``.  Unless ``batch``
    names it, its number of rows and their checksum do, so the same rows are
    stored once and a changed table is a new batch.  Without a target, a fresh
    one is made under the session's checkpoint folder.
    """
    from tallyline.session import new_state_dir
    from tallyline.streaming.incremental import apply_name_count_batches

    if target is None:
        state = new_state_dir(spark, "upsert_name_counts")
        target, ledger = f"{state}/target", f"{state}/ledger"
    ledger = ledger or f"{target.rstrip('/')}_ledger"
    rows = _names(spark, tables_dir)
    if batch is None:
        n, checksum = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(19,0)"))).first()
        batch = f"name_counts-{n}-{checksum or 0}"
    return apply_name_count_batches(spark, [(batch, rows)], target, ledger)


def name_counts_as_of(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Latest valid row per natural key among rows published at or before ``as_of``."""
    cutoff = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    names = _names(spark, tables_dir).where(F.col("published_at") <= cutoff)
    return latest_valid_names(names)


def name_correction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys republished with different births: first and last versions."""
    typed = typed_name_rows(_names(spark, tables_dir))
    first = F.min(F.struct(F.col("published_at"), F.col("births"))).alias("_first")
    last = F.max(F.struct(F.col("published_at"), F.col("births"))).alias("_last")
    return (
        typed.groupBy(*NAME_KEY)
        .agg(F.count_distinct("births").alias("versions"), first, last)
        .where(F.col("versions") >= 2)
        .select(
            *NAME_KEY,
            "versions",
            F.col("_first.births").alias("first_births"),
            F.col("_first.published_at").alias("first_published"),
            F.col("_last.births").alias("last_births"),
            F.col("_last.published_at").alias("last_published"),
        )
    )


# ---------------------------------------------------------------- births from the latest counts


def births_by_year_ethnicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[year, ethnicity, births, name_rows, names]`` per year and folded label."""
    latest = latest_valid_names(_names(spark, tables_dir))
    return latest.groupBy("year", fold_label("ethnicity").alias("ethnicity")).agg(
        F.sum("births").alias("births"),
        F.count(F.lit(1)).alias("name_rows"),
        F.count_distinct("first_name").alias("names"),
    )


def top_names_by_year_ethnicity(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` names by summed births within each year and exact ethnicity label.

    Ties go to the smaller name in byte order.
    """
    latest = latest_valid_names(_names(spark, tables_dir)).where(F.col("ethnicity").isNotNull())
    sums = latest.groupBy("year", "ethnicity", "first_name").agg(F.sum("births").alias("births"))
    top = top_k_per_group(
        sums,
        ["year", "ethnicity"],
        [F.col("births").desc(), F.col("first_name").asc()],
        k,
    )
    return top.select("year", "ethnicity", "rank_no", "first_name", "births")


def _latest_folded(spark: SparkSession, tables_dir: str, extra: list[str]) -> DataFrame:
    latest = latest_valid_names(_names(spark, tables_dir))
    pre = latest.groupBy("first_name", *extra).agg(F.sum("births").alias("births"))
    return _with_folded_name(pre)


def name_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[name, year, births, prev_births, change]`` per folded name and year."""
    per = (
        _latest_folded(spark, tables_dir, ["year"])
        .groupBy("name", "year")
        .agg(F.sum("births").alias("births"))
    )
    by_year = Window.partitionBy("name").orderBy("year")
    prev = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("births").over(by_year))
    return per.withColumn("prev_births", prev).withColumn("change", F.col("births") - F.col("prev_births"))


def unisex_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded names with births for both girls and boys, with the female share."""
    g = fold_label("gender")
    latest = latest_valid_names(_names(spark, tables_dir)).where(g.isin("FEMALE", "MALE"))
    pre = latest.groupBy("first_name").agg(
        F.sum(F.when(g == "FEMALE", F.col("births")).otherwise(0)).alias("female"),
        F.sum(F.when(g == "MALE", F.col("births")).otherwise(0)).alias("male"),
    )
    folded = _with_folded_name(pre)
    return (
        folded.groupBy("name")
        .agg(F.sum("female").alias("female"), F.sum("male").alias("male"))
        .where((F.col("female") > 0) & (F.col("male") > 0))
        .withColumn("female_share", F.col("female") / (F.col("female") + F.col("male")))
    )


def new_names_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[year, new_names, example_name]``: folded names by the year they first appear."""
    names = _names(spark, tables_dir, ["year", "first_name"]).where(
        is_year4("year") & F.col("first_name").isNotNull()
    )
    first_raw = names.groupBy("first_name").agg(F.min(F.col("year").cast("int")).alias("year"))
    folded = _with_folded_name(first_raw)
    first = folded.groupBy("name").agg(F.min("year").alias("year"))
    return first.groupBy("year").agg(
        F.count(F.lit(1)).alias("new_names"), F.min("name").alias("example_name")
    )


def distinctive_names_by_area(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``[area, rank, name, births, expected, score]``: the ``k`` names that set each jurisdiction apart.

    ``expected`` births follow from a name's overall popularity and the area's
    size.  Names given more often are ranked by the log-likelihood ratio
    between both, which favours neither rare names nor large areas.
    """
    here = _latest_folded(spark, tables_dir, ["area"]).groupBy("area", "name").agg(F.sum("births").alias("births"))
    # One row for each area.
    everywhere = Window.partitionBy(F.lit(0))
    areas = here.groupBy("area").agg(F.sum("births").alias("in_area")).withColumn("in_all", F.sum("in_area").over(everywhere))
    totals = here.groupBy("name").agg(F.sum("births").alias("of_name"))
    known = here.join(areas, "area").join(totals, "name").withColumn("expected", F.expr("double(in_area) * of_name / in_all"))
    part = lambda seen, due: F.when(seen > 0, seen * F.log(seen / due)).otherwise(0.0)
    rest = F.col("of_name") - F.col("births")
    score = 2 * (part(F.col("births"), F.col("expected")) + part(rest, F.col("of_name") - F.col("expected")))
    best = Window.partitionBy("area").orderBy(F.desc("score"), "name")
    return known.where("births > expected").withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "area", "rank", "name", "births", "expected", "score"
    )


# ---------------------------------------------------------------- approximate summaries


def approx_distinct_names_by_year(
    spark: SparkSession, tables_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Distinct first-name spellings per year, estimated by HyperLogLog++.

    ``rsd`` is the relative standard deviation; the default of 1% keeps
    estimates well inside a 5% error bound.
    """
    names = _names(spark, tables_dir, ["year", "first_name"]).where(
        is_year4("year") & F.col("first_name").isNotNull()
    )
    return names.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.approx_count_distinct("first_name", rsd).cast("double").alias("distinct_names")
    )


def approx_births_quantiles(
    spark: SparkSession, tables_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile of published births per folded label.

    ``percentile_approx`` with ``accuracy`` 10000 has a rank error of 1/10000
    of the group size; each returned value is a births value of the group.
    """
    names = _names(spark, tables_dir, ["ethnicity", "births"])
    b = parse_births("births")
    kept = names.where(F.col("ethnicity").isNotNull() & b.isNotNull()).select(
        fold_label("ethnicity").alias("ethnicity"), b.alias("b")
    )
    q = F.percentile_approx("b", [0.5, 0.9, 0.99], accuracy)
    return (
        kept.groupBy("ethnicity")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "ethnicity",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_heavy_hitter_names(
    spark: SparkSession, tables_dir: str, share: float = 0.01
) -> DataFrame:
    """Spellings holding at least ``share`` of all name rows, with their row counts.

    Counts per spelling combine partially per task, so the exact count costs
    one shuffle of the vocabulary; exact counts meet any stated error bound.
    """
    names = _names(spark, tables_dir, ["first_name"]).where(F.col("first_name").isNotNull())
    counts = count_by(names, "first_name", "est_rows")
    # N is summed from the per-name counts, so the table is scanned once.
    total = counts.select(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(share))


# ---------------------------------------------------------------- SQL of the same results
# Used to check the jobs against another engine over the same tables.


def _valid_names_cte(published_until: str | None = None) -> str:
    until = f"published_at <= TIMESTAMP '{published_until}' AND " if published_until else ""
    return rf"""
valid AS (
  SELECT CAST(year AS INTEGER) AS year, gender, ethnicity, first_name,
         TRY_CAST(births AS BIGINT) AS births,
         CASE WHEN regexp_full_match(rank, '[0-9]{{1,9}}') THEN CAST(rank AS INTEGER) END AS rank,
         area, published_at
  FROM name_counts
  WHERE {until}regexp_full_match(year, '[0-9]{{4}}') AND first_name IS NOT NULL
    AND NOT regexp_full_match(first_name, '\s*') AND regexp_full_match(births, '[0-9]+'))"""


def _latest_names_cte(published_until: str | None = None) -> str:
    return _valid_names_cte(published_until) + """,
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (
    PARTITION BY area, year, gender, ethnicity, first_name
    ORDER BY published_at DESC, births DESC, rank DESC NULLS LAST) = 1)"""


_VALID_NAMES = _valid_names_cte()
_LATEST_NAMES = _latest_names_cte()

_FOLD = r"upper(regexp_replace(nfc_normalize({x}), '^\s+|\s+$', '', 'g'))"
_FOLD_LABEL = r"upper(regexp_replace({x}, '^\s+|\s+$', '', 'g'))"

NAME_FREQUENCY_ALL_ETHNICITIES_SQL = """
SELECT ethnicity, first_name, count(*) AS n FROM name_counts GROUP BY ethnicity, first_name
"""

NAME_FREQUENCY_BY_AREA_SQL = """
SELECT area, first_name, count(*) AS n FROM name_counts
WHERE ethnicity = 'HISPANIC' GROUP BY area, first_name
"""

NAME_FREQUENCY_CASE_FOLDED_SQL = f"""
SELECT {_FOLD.format(x='first_name')} AS name, count(*) AS n FROM name_counts
WHERE {_FOLD.format(x='ethnicity')} = 'HISPANIC' AND first_name IS NOT NULL
  AND {_FOLD.format(x='first_name')} <> ''
GROUP BY 1
"""

BIRTHS_BY_NAME_SQL = """
SELECT first_name,
       sum(CASE WHEN regexp_full_match(births, '[+-]?[0-9]+')
                THEN coalesce(try_cast(births AS INTEGER), 0) ELSE 0 END)::BIGINT AS births,
       count(*) AS rows
FROM name_counts WHERE ethnicity = 'HISPANIC' GROUP BY first_name
"""

ETHNICITY_LABEL_COUNTS_SQL = f"""
WITH l AS (
  SELECT ethnicity AS label, {_FOLD_LABEL.format(x='ethnicity')} AS folded, count(*) AS rows
  FROM name_counts GROUP BY ethnicity)
SELECT label, folded, rows, sum(rows) OVER (PARTITION BY folded)::BIGINT AS folded_rows FROM l
"""

ETHNICITY_HARMONIZED_COUNTS_SQL = f"""
WITH f AS (
  SELECT CAST(year AS INTEGER) AS year, {_FOLD_LABEL.format(x='ethnicity')} AS e FROM name_counts
  WHERE regexp_full_match(year, '[0-9]{{4}}')),
m AS (
  SELECT year,
    CASE WHEN e IN ('HISPANIC', 'WHITE NON HISPANIC', 'BLACK NON HISPANIC', 'ASIAN AND PACIFIC ISLANDER') THEN e
         WHEN e <> '' AND (starts_with('HISPANIC', e)::INT + starts_with('WHITE NON HISPANIC', e)::INT
                           + starts_with('BLACK NON HISPANIC', e)::INT
                           + starts_with('ASIAN AND PACIFIC ISLANDER', e)::INT) = 1
         THEN CASE WHEN starts_with('HISPANIC', e) THEN 'HISPANIC'
                   WHEN starts_with('WHITE NON HISPANIC', e) THEN 'WHITE NON HISPANIC'
                   WHEN starts_with('BLACK NON HISPANIC', e) THEN 'BLACK NON HISPANIC'
                   ELSE 'ASIAN AND PACIFIC ISLANDER' END
    END AS ethnicity
  FROM f)
SELECT year, ethnicity, count(*) AS rows FROM m GROUP BY year, ethnicity
"""

DUPLICATE_ROW_COUNTS_SQL = """
SELECT year, gender, ethnicity, first_name, births, rank, area, published_at, count(*) AS copies
FROM name_counts GROUP BY ALL HAVING count(*) > 1
"""

ROWS_PER_AREA_SQL = """
WITH n AS (SELECT area, count(*) AS c FROM name_counts GROUP BY area),
i AS (SELECT area, count(*) AS c FROM incident_counts GROUP BY area)
SELECT coalesce(n.area, i.area) AS area, coalesce(n.c, 0) AS name_rows, coalesce(i.c, 0) AS incident_rows,
       coalesce(n.c, 0) / (SELECT count(*) FROM name_counts)::DOUBLE AS name_share
FROM n FULL OUTER JOIN i ON n.area = i.area
"""

LATE_NAME_ROWS_SQL = """
WITH r AS (
  SELECT area, CAST(year AS INTEGER) AS year, published_at,
         published_at >= make_timestamp(CAST(year AS INTEGER) + 2, 1, 1, 0, 0, 0) AS late
  FROM name_counts WHERE regexp_full_match(year, '[0-9]{4}'))
SELECT area, year, count(*) FILTER (WHERE late) AS late_rows, count(*) AS all_rows,
       min(published_at) FILTER (WHERE late) AS first_late,
       max(published_at) FILTER (WHERE late) AS last_late
FROM r GROUP BY area, year HAVING count(*) FILTER (WHERE late) > 0
"""

LOAD_NAME_COUNTS_SQL = f"""
WITH name_counts AS (SELECT DISTINCT * FROM main.name_counts), {_VALID_NAMES}
SELECT * FROM valid
"""

NAME_COUNTS_RULE_VIOLATIONS_SQL = r"""
WITH r AS (
  SELECT year, CASE
    WHEN year IS NULL OR NOT regexp_full_match(year, '[0-9]{4}') THEN 'bad_year'
    WHEN first_name IS NULL OR regexp_full_match(first_name, '\s*') THEN 'bad_name'
    WHEN births IS NULL OR NOT regexp_full_match(births, '[0-9]+') THEN 'bad_births' END AS rule
  FROM name_counts)
SELECT rule, count(*) AS rows, min(year) AS example_year FROM r WHERE rule IS NOT NULL GROUP BY rule
"""

UPSERT_NAME_COUNTS_SQL = f"""
WITH {_LATEST_NAMES}
SELECT year, gender, ethnicity, first_name, births, rank, area, published_at FROM latest
"""

NAME_COUNTS_AS_OF_SQL = f"""
WITH {_latest_names_cte("2015-01-01 00:00:00")}
SELECT year, gender, ethnicity, first_name, births, rank, area, published_at FROM latest
"""

NAME_CORRECTION_HISTORY_SQL = f"""
WITH {_VALID_NAMES}
SELECT area, year, gender, ethnicity, first_name, count(DISTINCT births) AS versions,
       arg_min(births, (published_at, births)) AS first_births, min(published_at) AS first_published,
       arg_max(births, (published_at, births)) AS last_births, max(published_at) AS last_published
FROM valid GROUP BY area, year, gender, ethnicity, first_name
HAVING count(DISTINCT births) >= 2
"""

BIRTHS_BY_YEAR_ETHNICITY_SQL = f"""
WITH {_LATEST_NAMES}
SELECT year, {_FOLD_LABEL.format(x='ethnicity')} AS ethnicity, sum(births)::BIGINT AS births,
       count(*) AS name_rows, count(DISTINCT first_name) AS names
FROM latest GROUP BY 1, 2
"""

TOP_NAMES_BY_YEAR_ETHNICITY_SQL = f"""
WITH {_LATEST_NAMES},
s AS (SELECT year, ethnicity, first_name, sum(births)::BIGINT AS births FROM latest
      WHERE ethnicity IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY year, ethnicity
                                   ORDER BY births DESC, first_name ASC) AS rank_no FROM s)
SELECT year, ethnicity, CAST(rank_no AS INTEGER) AS rank_no, first_name, births FROM r WHERE rank_no <= 10
"""

NAME_YEAR_TREND_SQL = f"""
WITH {_LATEST_NAMES},
s AS (SELECT {_FOLD.format(x='first_name')} AS name, year, sum(births)::BIGINT AS births
      FROM latest GROUP BY 1, 2)
SELECT a.name, a.year, a.births, b.births AS prev_births, a.births - b.births AS change
FROM s a LEFT JOIN s b ON a.name = b.name AND b.year = a.year - 1
WHERE a.name <> ''
"""

UNISEX_NAMES_SQL = f"""
WITH {_LATEST_NAMES},
s AS (SELECT {_FOLD.format(x='first_name')} AS name,
        sum(CASE WHEN {_FOLD_LABEL.format(x='gender')} = 'FEMALE' THEN births ELSE 0 END)::BIGINT AS female,
        sum(CASE WHEN {_FOLD_LABEL.format(x='gender')} = 'MALE' THEN births ELSE 0 END)::BIGINT AS male
      FROM latest WHERE {_FOLD_LABEL.format(x='gender')} IN ('FEMALE', 'MALE') GROUP BY 1)
SELECT name, female, male, female / (female + male)::DOUBLE AS female_share FROM s
WHERE female > 0 AND male > 0 AND name <> ''
"""

NEW_NAMES_BY_YEAR_SQL = f"""
WITH f AS (
  SELECT {_FOLD.format(x='first_name')} AS name, min(CAST(year AS INTEGER)) AS year FROM name_counts
  WHERE regexp_full_match(year, '[0-9]{{4}}') AND first_name IS NOT NULL GROUP BY 1)
SELECT year, count(*) AS new_names, min(name) AS example_name FROM f WHERE name <> '' GROUP BY year
"""

NAME_COUNTS_QUARANTINE_SQL = r"""
SELECT *, CASE
    WHEN year IS NULL OR NOT regexp_full_match(year, '[0-9]{4}') THEN 'bad_year'
    WHEN first_name IS NULL OR regexp_full_match(first_name, '\s*') THEN 'bad_name'
    ELSE 'bad_births' END AS reason
FROM name_counts
WHERE year IS NULL OR NOT regexp_full_match(year, '[0-9]{4}')
   OR first_name IS NULL OR regexp_full_match(first_name, '\s*')
   OR births IS NULL OR NOT regexp_full_match(births, '[0-9]+')
"""
