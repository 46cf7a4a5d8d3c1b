"""Layoffs: staged cleaning of a dirty event table, then trend and ranking reports.

``clean_layoffs`` is one lazy plan over the raw table: repeats removed (before any trimming),
company trimmed, industry and country standardised, text dates parsed, blank industries imputed
from other rows of the same company, and events without any measure dropped. The raw table is never
modified; ``write_clean_layoffs`` stores the result as a new table. The reports build on the clean
plan. Text compares without regard to case or accents; a group is spelled as its smallest member
by code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_date
from tessera.functions.text import blank_to_null, byte_length, ci_ai
from tessera.operators.cleaning import (
    canonicalize_prefix,
    coerce_numeric,
    drop_all_null,
    duplicate_groups,
    find_duplicates,
    impute_from_peers,
    remove_duplicates,
    strip_punctuation,
)
from tessera.operators.windows import top_n_per_group
from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table

COLUMNS = ["company", "location", "industry", "total_laid_off", "percentage_laid_off", "date", "stage",
           "country", "funds_raised_millions"]


def raw_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "layoffs_raw")


def standardise(df: DataFrame) -> DataFrame:
    """Steps 2-5: trim company, canonical ``Crypto``, dot-free ``United States``, parsed date."""
    return df.withColumns({
        "company": F.trim(F.col("company")),
        "industry": canonicalize_prefix("industry", "crypto", "Crypto"),
        "country": strip_punctuation("country", "United State", "."),
        "date": parse_date("date", "M/d/yyyy"),
    })


def clean_layoffs(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Raw layoff events to the clean table (lazy). ``dedupe=False`` keeps every repeat.

    Repeats compare text without case or accents; the industry donor is the smallest industry among
    rows of the same company compared without case.
    """
    staged = remove_duplicates(raw, COLUMNS, text_insensitive=True) if dedupe else raw
    std = standardise(staged).withColumn("industry", blank_to_null("industry"))
    imputed = impute_from_peers(std, ["company"], "industry", text_insensitive=True, collation="UTF8_LCASE")
    return drop_all_null(imputed, ["total_laid_off", "percentage_laid_off"]).select(*COLUMNS)


def write_clean_layoffs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Whole cleaning job: the clean table written as a new Parquet table and read back."""
    return materialize(clean_layoffs(raw_layoffs(spark, data_dir)), "layoffs_clean", path)


CLEAN_LAYOFFS_SQL = """
WITH d AS (
  SELECT min({'company': company, 'location': location, 'industry': industry, 'total_laid_off': total_laid_off,
              'percentage_laid_off': percentage_laid_off, 'date': date, 'stage': stage, 'country': country,
              'funds_raised_millions': funds_raised_millions}) AS r
  FROM layoffs_raw
  GROUP BY lower(strip_accents(company)), lower(strip_accents(location)), lower(strip_accents(industry)), total_laid_off,
           lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)), lower(strip_accents(stage)),
           lower(strip_accents(country)), funds_raised_millions
), s AS (
  SELECT trim(r.company, ' ') AS company, r.location AS location,
         nullif(CASE WHEN r.industry ILIKE 'crypto%' THEN 'Crypto' ELSE r.industry END, '') AS industry,
         r.total_laid_off AS total_laid_off, r.percentage_laid_off AS percentage_laid_off,
         try_strptime(r.date, '%m/%d/%Y')::DATE AS date, r.stage AS stage,
         CASE WHEN r.country ILIKE 'United State%' THEN trim(replace(r.country, '.', ''), ' ') ELSE r.country END AS country,
         r.funds_raised_millions AS funds_raised_millions
  FROM d
), donors AS (
  SELECT lower(company) AS k, min(industry) AS donor FROM s WHERE industry IS NOT NULL GROUP BY 1
), clean AS (
  SELECT s.company, s.location, coalesce(s.industry, donors.donor) AS industry, s.total_laid_off, s.percentage_laid_off,
         s.date, s.stage, s.country, s.funds_raised_millions
  FROM s LEFT JOIN donors ON lower(s.company) = donors.k
  WHERE NOT (s.total_laid_off IS NULL AND s.percentage_laid_off IS NULL)
)
"""


CLEAN_LAYOFFS_RESULT_SQL = CLEAN_LAYOFFS_SQL + "SELECT * FROM clean"


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_layoffs(raw_layoffs(spark, data_dir))


# ---------------------------------------------------------------- audits before cleaning

def layoffs_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group of two or more equal raw rows (case/accent-insensitive, NULL = NULL) and its copies."""
    return duplicate_groups(raw_layoffs(spark, data_dir), COLUMNS, text_insensitive=True, count_name="copies")


LAYOFFS_DUPLICATE_GROUPS_SQL = """
SELECT r.company, r.location, r.industry, r.total_laid_off, r.percentage_laid_off, r.date, r.stage, r.country,
       r.funds_raised_millions, copies FROM (
  SELECT min({'company': company, 'location': location, 'industry': industry, 'total_laid_off': total_laid_off,
              'percentage_laid_off': percentage_laid_off, 'date': date, 'stage': stage, 'country': country,
              'funds_raised_millions': funds_raised_millions}) AS r, count(*) AS copies
  FROM layoffs_raw
  GROUP BY lower(strip_accents(company)), lower(strip_accents(location)), lower(strip_accents(industry)), total_laid_off,
           lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)), lower(strip_accents(stage)),
           lower(strip_accents(country)), funds_raised_millions
  HAVING count(*) >= 2)
"""


def layoffs_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows that cleaning removes as repeats, numbered from 2 within their group; the row it keeps is number 1."""
    return find_duplicates(raw_layoffs(spark, data_dir).select(*COLUMNS))


LAYOFFS_REPEATED_ROWS_SQL = """
SELECT * FROM (
  SELECT *, (row_number() OVER (
    PARTITION BY lower(strip_accents(company)), lower(strip_accents(location)), lower(strip_accents(industry)), total_laid_off,
                 lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)), lower(strip_accents(stage)),
                 lower(strip_accents(country)), funds_raised_millions
    ORDER BY company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions))::INT AS row_num
  FROM layoffs_raw)
WHERE row_num > 1
"""


def layoffs_industry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-location pairs with a NULL industry on some row, and each industry other rows could donate."""
    raw = raw_layoffs(spark, data_dir)
    staged = standardise(remove_duplicates(raw, COLUMNS)).withColumn("industry", blank_to_null("industry"))
    keyed = staged.filter(F.col("company").isNotNull() & F.col("location").isNotNull()).withColumns(
        {"_ck": ci_ai("company"), "_lk": ci_ai("location")})
    groups = keyed.groupBy("_ck", "_lk").agg(
        F.min("company").alias("company"), F.min("location").alias("location"),
        F.count_if(F.col("industry").isNull()).alias("_missing"))
    donors = keyed.filter(F.col("industry").isNotNull()).select(
        "_ck", "_lk", F.col("industry").alias("donor_industry")).distinct()
    return groups.filter(F.col("_missing") > 0).join(donors, ["_ck", "_lk"], "inner").select(
        "company", "location", "donor_industry")


LAYOFFS_INDUSTRY_CANDIDATES_SQL = CLEAN_LAYOFFS_SQL + """
, keyed AS (SELECT *, lower(strip_accents(company)) AS ck, lower(strip_accents(location)) AS lk FROM s
            WHERE company IS NOT NULL AND location IS NOT NULL)
, g AS (SELECT ck, lk, min(company) AS company, min(location) AS location FROM keyed GROUP BY ck, lk
        HAVING count(*) FILTER (WHERE industry IS NULL) > 0)
SELECT DISTINCT g.company, g.location, k.industry AS donor_industry
FROM g JOIN keyed k ON g.ck = k.ck AND g.lk = k.lk WHERE k.industry IS NOT NULL
"""


def layoffs_value_audit(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = (
        "company", "industry", "country", "stage")) -> DataFrame:
    """Distinct raw values of text columns with byte lengths and row counts (one scan, one aggregate)."""
    raw = raw_layoffs(spark, data_dir)
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("p"))
    return pairs.groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("rows")).select(
        "column_name", "value", byte_length("value").alias("byte_length"), "rows")


LAYOFFS_VALUE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, octet_length(encode({c}))::INT AS byte_length, count(*) AS rows "
    f"FROM layoffs_raw GROUP BY {c}" for c in ("company", "industry", "country", "stage"))


# ---------------------------------------------------------------- reports on the clean table

def layoffs_full_shutdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events whose percentage, read as a number, is 1; biggest fundraisers first."""
    c = _clean(spark, data_dir)
    return c.filter(coerce_numeric("percentage_laid_off") == 1.0).orderBy(
        F.col("funds_raised_millions").desc_nulls_last())


LAYOFFS_FULL_SHUTDOWNS_SQL = CLEAN_LAYOFFS_SQL + """
SELECT * FROM clean WHERE TRY_CAST(trim(percentage_laid_off) AS DOUBLE) = 1 ORDER BY funds_raised_millions DESC NULLS LAST
"""


def totals_by(clean: DataFrame, key: str, measure: str = "total_laid_off") -> DataFrame:
    """Sum of ``measure`` per case/accent-insensitive ``key``, largest first (all-NULL groups sum to NULL)."""
    return (clean.groupBy(ci_ai(key).alias("_k"))
            .agg(F.min(key).alias(key), F.sum(measure).cast("long").alias(measure))
            .select(key, measure).orderBy(F.col(measure).desc_nulls_last()))


def layoffs_totals_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per company over all time, largest first."""
    return totals_by(_clean(spark, data_dir), "company")


def layoffs_totals_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per industry over all time, largest first; NULL industry is its own row."""
    return totals_by(_clean(spark, data_dir), "industry")


def layoffs_totals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per country over all time, largest first."""
    return totals_by(_clean(spark, data_dir), "country")


def _totals_sql(key: str) -> str:
    return CLEAN_LAYOFFS_SQL + (
        f"SELECT min({key}) AS {key}, sum(total_laid_off)::BIGINT AS total_laid_off FROM clean "
        f"GROUP BY lower(strip_accents({key}))")


LAYOFFS_TOTALS_BY_COMPANY_SQL = _totals_sql("company")
LAYOFFS_TOTALS_BY_INDUSTRY_SQL = _totals_sql("industry")
LAYOFFS_TOTALS_BY_COUNTRY_SQL = _totals_sql("country")


def layoffs_monthly_rolling_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layoffs per ``yyyy-MM`` month with the all-time running total.

    The running total is a window over the monthly aggregate (one row per month), never over events.
    """
    c = _clean(spark, data_dir).filter(F.col("date").isNotNull())
    monthly = c.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.sum("total_laid_off").cast("long").alias("total_laid_off"))
    from pyspark.sql import Window
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("rolling_total", F.sum("total_laid_off").over(w).cast("long")).orderBy("month")


LAYOFFS_MONTHLY_ROLLING_TOTAL_SQL = CLEAN_LAYOFFS_SQL + """
, m AS (SELECT strftime(date, '%Y-%m') AS month, sum(total_laid_off)::BIGINT AS total_laid_off FROM clean
        WHERE date IS NOT NULL GROUP BY 1)
SELECT month, total_laid_off, (sum(total_laid_off) OVER (ORDER BY month))::BIGINT AS rolling_total FROM m ORDER BY month
"""


def yearly_company_totals(clean: DataFrame) -> DataFrame:
    """People laid off per company and calendar year; undated events form the NULL year."""
    return clean.groupBy(ci_ai("company").alias("_k"), F.year("date").alias("year")).agg(
        F.min("company").alias("company"), F.sum("total_laid_off").cast("long").alias("total_laid_off")
    ).select("company", "year", "total_laid_off")


def layoffs_yearly_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per company and year, keeping undated events as a NULL year."""
    return yearly_company_totals(_clean(spark, data_dir))


LAYOFFS_YEARLY_COMPANY_TOTALS_SQL = CLEAN_LAYOFFS_SQL + """
SELECT min(company) AS company, year(date)::INT AS year, sum(total_laid_off)::BIGINT AS total_laid_off
FROM clean GROUP BY lower(strip_accents(company)), year(date)
"""


def top_companies_per_year(clean: DataFrame, n: int = 5) -> DataFrame:
    """Companies with dense rank at most ``n`` by yearly total within each year; ties kept."""
    yearly = yearly_company_totals(clean).filter(F.col("year").isNotNull())
    ranked = top_n_per_group(yearly, ["year"], [F.col("total_laid_off").desc_nulls_last()], n, "ranking")
    return ranked.select("year", "company", "total_laid_off", F.col("ranking").cast("int"))


def layoffs_top_companies_per_year(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """End-to-end job: clean raw events, total per company and year, keep the top ``n`` per year."""
    return top_companies_per_year(_clean(spark, data_dir), n)


LAYOFFS_TOP_COMPANIES_PER_YEAR_SQL = CLEAN_LAYOFFS_SQL + """
, y AS (SELECT year(date)::INT AS year, min(company) AS company, sum(total_laid_off)::BIGINT AS total_laid_off
        FROM clean WHERE date IS NOT NULL GROUP BY lower(strip_accents(company)), year(date))
, r AS (SELECT *, (dense_rank() OVER (PARTITION BY year ORDER BY total_laid_off DESC NULLS LAST))::INT AS ranking FROM y)
SELECT year, company, total_laid_off, ranking FROM r WHERE ranking <= 5
"""


def layoffs_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single layoff, largest numeric percentage and the date range of the clean events."""
    return _clean(spark, data_dir).agg(
        F.max("total_laid_off").alias("max_total_laid_off"),
        F.max(coerce_numeric("percentage_laid_off")).alias("max_percentage"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


LAYOFFS_EXTREMES_SQL = CLEAN_LAYOFFS_SQL + """
SELECT max(total_laid_off) AS max_total_laid_off,
       max(CASE WHEN isfinite(TRY_CAST(trim(percentage_laid_off) AS DOUBLE)) THEN TRY_CAST(trim(percentage_laid_off) AS DOUBLE) END) AS max_percentage,
       min(date) AS first_date, max(date) AS last_date FROM clean
"""


# ---------------------------------------------------------------- further reports

def layoffs_totals_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per funding stage over all time, largest first; NULL stage is its own row."""
    return totals_by(_clean(spark, data_dir), "stage")


LAYOFFS_TOTALS_BY_STAGE_SQL = _totals_sql("stage")


def layoffs_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off and events per calendar year of the clean table; undated events form the NULL year."""
    return _clean(spark, data_dir).groupBy(F.year("date").alias("year")).agg(
        F.sum("total_laid_off").cast("long").alias("total_laid_off"), F.count(F.lit(1)).alias("events")
    ).orderBy(F.col("year").asc_nulls_last())


LAYOFFS_YEARLY_TOTALS_SQL = CLEAN_LAYOFFS_SQL + """
SELECT year(date)::INT AS year, sum(total_laid_off)::BIGINT AS total_laid_off, count(*) AS events FROM clean GROUP BY 1
"""


def layoffs_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage of the cleaning job, to audit what every step changed.

    One row per step: ``raw`` rows, rows after removing ``repeats``, rows whose text date did not
    parse (``unparsed_dates``), industries blank or NULL before imputation (``missing_industry``),
    industries still NULL after it (``unimputed_industry``), and the ``clean`` rows left after
    dropping events without any measure.
    """
    raw = raw_layoffs(spark, data_dir)
    distinct = remove_duplicates(raw, COLUMNS)
    staged = standardise(distinct).withColumn("industry", blank_to_null("industry"))
    imputed = impute_from_peers(staged, ["company"], "industry", text_insensitive=True, collation="UTF8_LCASE")
    stages = [
        (raw, {"raw": F.count(F.lit(1))}),
        (distinct, {"repeats": F.count(F.lit(1)),
                    "unparsed_dates": F.count_if((F.trim("date") != "") & parse_date("date").isNull())}),
        (staged, {"missing_industry": F.count_if(F.col("industry").isNull())}),
        (imputed, {"unimputed_industry": F.count_if(F.col("industry").isNull()),
                   "clean": F.count_if(F.col("total_laid_off").isNotNull() | F.col("percentage_laid_off").isNotNull())}),
    ]
    out = None
    for df, aggs in stages:
        row = df.agg(*[v.cast("long").alias(k) for k, v in aggs.items()]).unpivot([], list(aggs), "step", "rows")
        out = row if out is None else out.unionByName(row)
    return out


def layoffs_industry_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """People laid off per industry and calendar year, with each industry's share of its year.

    Industries group without case or accents (spelled as their smallest member); undated events
    are left out. The year totals come from the per-(industry, year) aggregate, so the share needs
    no pass over the events beyond the grouped sum.
    """
    clean = _clean(spark, data_dir).filter(F.col("date").isNotNull())
    per = clean.groupBy(ci_ai("industry").alias("_k"), F.year("date").alias("year")).agg(
        F.min("industry").alias("industry"), F.sum("total_laid_off").cast("long").alias("total_laid_off"))
    years = per.groupBy("year").agg(F.sum("total_laid_off").alias("_year_total"))
    return per.join(years, "year", "inner").select(
        "industry", "year", "total_laid_off",
        F.try_divide(F.col("total_laid_off").cast("double"),
                     F.when(F.col("_year_total") != 0, F.col("_year_total")).cast("double")).alias("share_of_year"))


LAYOFFS_INDUSTRY_TREND_SQL = CLEAN_LAYOFFS_SQL + """
, per AS (SELECT min(industry) AS industry, year(date)::INT AS year, sum(total_laid_off)::BIGINT AS total_laid_off
          FROM clean WHERE date IS NOT NULL GROUP BY lower(strip_accents(industry)), year(date))
SELECT industry, year, total_laid_off,
       total_laid_off::DOUBLE / nullif(sum(total_laid_off) OVER (PARTITION BY year), 0)::DOUBLE AS share_of_year
FROM per
"""
