"""Catalog analyses over the titles table.

Every analysis takes the normalized catalog (see ``normalize_titles``); the
rankings, profiles, pairs and trends use only the two real content types,
'Movie' and 'TV Show', compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import (
    parse_long_date,
    split_list,
    unit_quantity,
)
from reelframe.operators.pairs import count_key_pairs, count_row_pairs
from reelframe.operators.quantiles import approx_quantiles
from reelframe.operators.ranking import top_k, top_ranks_per_group, winner_per_group
from reelframe.operators.trend import with_linear_trend
from reelframe.session import claim_output, fresh_work_path
from reelframe.sources.tables import TITLE_COLUMNS, read_table

CONTENT_TYPES = ("Movie", "TV Show")

# ---------------------------------------------------------------- normalize


def typed_catalog(df: DataFrame) -> DataFrame:
    """Type the catalog columns in one projection: minutes and seasons from
    the duration text, date_added as a date and listed_in as a list."""
    return df.withColumns(
        {
            "date_added": parse_long_date("date_added"),
            "listed_in": split_list("listed_in"),
            "duration_min": unit_quantity("duration", "min"),
            "duration_season": unit_quantity("duration", "Season"),
        }
    )


def normalize_titles(titles: DataFrame) -> DataFrame:
    """The typed catalog: the twelve title columns plus minutes and seasons."""
    return typed_catalog(titles.select(*TITLE_COLUMNS))


def content_rows(normalized: DataFrame) -> DataFrame:
    """Rows whose type is exactly one of the two content types."""
    return normalized.where(F.col("type").isin(*CONTENT_TYPES))


def load_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_titles(read_table(spark, data_dir, "titles"))


def load_content(spark: SparkSession, data_dir: str) -> DataFrame:
    # The type filter is applied to the raw scan so it reaches Parquet.
    raw = read_table(spark, data_dir, "titles").where(F.col("type").isin(*CONTENT_TYPES))
    return normalize_titles(raw)


# ----------------------------------------------------------- analyses on DFs


def top_countries(content: DataFrame, n: int = 3) -> DataFrame:
    """Per type, countries (pieces of the country list) in the top ``n`` dense ranks of entries."""
    counts = (
        content.select("type", F.explode(split_list("country")).alias("country"))
        .groupBy("type", "country")
        .agg(F.count(F.lit(1)).alias("nb_titles"))
    )
    return top_ranks_per_group(counts, ["type"], "nb_titles", n)


def actor_statistics(content: DataFrame) -> DataFrame:
    """Per performer: distinct titles, film and show entries, distinct categories (NULL if none)."""
    entries = content.select("show_id", "type", "listed_in", F.explode(split_list("cast")).alias("actor"))
    stats = entries.groupBy("actor").agg(
        F.count_distinct("show_id").alias("total_contents"),
        F.count_if(F.col("type") == "Movie").alias("nb_movies"),
        F.count_if(F.col("type") == "TV Show").alias("nb_tv_shows"),
    )
    # A separate aggregate: actors none of whose rows list a category are
    # absent here and get NULL from the left join, not 0.
    genres = (
        entries.where(F.col("listed_in").isNotNull())
        .select("actor", F.explode("listed_in").alias("genre"))
        .groupBy("actor")
        .agg(F.count_distinct("genre").alias("genre_diversity"))
    )
    return stats.join(genres, "actor", "left").select(
        "actor", "total_contents", "nb_movies", "nb_tv_shows", "genre_diversity"
    )


def actor_pair_counts(content: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` performer pairs with the most entry pairs sharing a show_id."""
    entries = content.select("show_id", F.explode(split_list("cast")).alias("actor"))
    pairs = count_key_pairs(entries, "show_id", "actor", "actor_1", "actor_2", "nb_collaborations", weighted=True)
    return top_k(pairs, [F.desc("nb_collaborations"), F.asc("actor_1"), F.asc("actor_2")], k)


def yearly_trend(content: DataFrame) -> DataFrame:
    """Dated rows per year of addition, with the least-squares line over the years."""
    yearly = (
        content.where(F.col("date_added").isNotNull())
        .groupBy(F.year("date_added").alias("year"))
        .agg(F.count(F.lit(1)).alias("nb_added"))
    )
    return with_linear_trend(yearly, "year", "nb_added").orderBy("year")


def average_releases(content: DataFrame) -> DataFrame:
    """Mean number of dated rows per release year (NULL year is its own group)."""
    per_year = (
        content.where(F.col("date_added").isNotNull())
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_year.agg(F.avg("n").cast("double").alias("avg_productions"))


def summary_cube(titles: DataFrame) -> DataFrame:
    """(type, country, category, decade, n_titles) for every combination of values
    that some title has, where NULL stands for any value.

    Nearly every show has one record, or equal ones.  These are counted before
    anything is shuffled by combination; only shows with differing records have
    their combinations compared with each other."""
    names = ["type", "country", "category", "decade"]
    year = F.when(F.col("release_year").rlike(r"\A[0-9]{4}\z"), F.col("release_year").cast("int"))
    rows = titles.where(F.col("type").isin(*CONTENT_TYPES)).select("show_id", F.struct(
        F.array("type").alias("type"),
        F.array_distinct(split_list("country")).alias("country"),
        F.array_distinct(split_list("listed_in")).alias("category"),
        F.array(year - year % 10).alias("decade"),
    ).alias("values"))

    def combinations(df: DataFrame) -> DataFrame:
        for name in names:
            held = F.filter(F.coalesce(F.col(f"values.{name}"), F.array()), lambda v: v.isNotNull())
            df = df.withColumn(name, F.explode(F.concat(held, F.array(F.lit(None)))))
        return df.drop("values")

    shows = rows.groupBy("show_id").agg(F.min("values").alias("values"), F.max("values").alias("other"))
    single = combinations(shows.where("values = other").select("show_id", "values"))
    several = combinations(rows.join(shows.where("values != other"), "show_id", "left_semi")).distinct()
    return single.unionByName(several).groupBy(*names).agg(F.count(F.lit(1)).alias("n_titles"))


# ------------------------------------------------------------------ queries


def catalog_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog: one row per titles row."""
    return load_normalized(spark, data_dir)


def top_countries_by_type(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per content type, countries in the top ``n`` dense ranks of title count."""
    return top_countries(load_content(spark, data_dir), n)


def actor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per performer: distinct titles, film and show entries, distinct categories."""
    return actor_statistics(load_content(spark, data_dir))


def actor_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` co-starring pairs with the most shared entries."""
    return actor_pair_counts(load_content(spark, data_dir), k)


def yearly_additions_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles added per year with a least-squares line over the yearly counts."""
    return yearly_trend(load_content(spark, data_dir))


def avg_releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean titles per release year among titles with a readable date added."""
    return average_releases(load_content(spark, data_dir))


def director_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per director: distinct titles, film and show rows, first and last addition."""
    content = load_content(spark, data_dir).where(F.col("director").isNotNull())
    return content.groupBy("director").agg(
        F.count_distinct("show_id").alias("total_contents"),
        F.count_if(F.col("type") == "Movie").alias("nb_movies"),
        F.count_if(F.col("type") == "TV Show").alias("nb_tv_shows"),
        F.min("date_added").alias("first_added"),
        F.max("date_added").alias("last_added"),
    )


def top_genres_by_country(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per country, categories in the top ``n`` dense ranks of entry count."""
    content = load_content(spark, data_dir)
    counts = (
        content.select(F.explode(split_list("country")).alias("country"), "listed_in")
        .select("country", F.explode("listed_in").alias("category"))
        .groupBy("country", "category")
        .agg(F.count(F.lit(1)).alias("nb_titles"))
    )
    return top_ranks_per_group(counts, ["country"], "nb_titles", n)


def actor_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each performer's most frequent category (ties: smallest category)."""
    content = load_content(spark, data_dir)
    entries = (
        content.select(F.explode(F.filter(split_list("cast"), lambda x: x != "")).alias("actor"), "listed_in")
        .select("actor", F.explode("listed_in").alias("category"))
        .groupBy("actor", "category")
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )
    return winner_per_group(entries, ["actor"], "n_titles", "category").select("actor", "category", "n_titles")


def country_coproduction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of countries credited on the same title row, with row counts."""
    content = load_content(spark, data_dir)
    members = F.filter(split_list("country"), lambda x: x != "")
    return count_row_pairs(content, members, "country_1", "country_2", "nb_titles")


def category_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories listed on the same title row, with row counts."""
    content = load_content(spark, data_dir)
    members = F.filter(F.col("listed_in"), lambda x: x != "")
    return count_row_pairs(content, members, "category_1", "category_2", "nb_titles")


def monthly_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles added per content type and calendar month."""
    content = load_content(spark, data_dir).where(F.col("date_added").isNotNull())
    return content.groupBy(
        "type", F.year("date_added").alias("year"), F.month("date_added").alias("month")
    ).agg(F.count(F.lit(1)).alias("nb_added"))


def additions_trend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly additions per content type, each with its own trend line."""
    content = load_content(spark, data_dir).where(F.col("date_added").isNotNull())
    yearly = content.groupBy("type", F.year("date_added").alias("year")).agg(F.count(F.lit(1)).alias("nb_added"))
    return with_linear_trend(yearly, "year", "nb_added", group_cols=["type"]).select(
        "type", "year", "nb_added", "regression_trend"
    )


def catalog_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content type: readable minutes and seasons with mean, min and max."""
    content = load_content(spark, data_dir)
    return content.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("duration_min").alias("n_minutes"),
        F.avg("duration_min").cast("double").alias("avg_minutes"),
        F.min("duration_min").alias("min_minutes"),
        F.max("duration_min").alias("max_minutes"),
        F.count("duration_season").alias("n_seasons"),
        F.avg("duration_season").cast("double").alias("avg_seasons"),
        F.min("duration_season").alias("min_seasons"),
        F.max("duration_season").alias("max_seasons"),
    )


def approx_distinct_actors(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Distinct performers estimated with HyperLogLog++ (relative standard
    error ``rsd``); sketches merge, so this is one pass with no shuffle of
    the names."""
    content = load_content(spark, data_dir)
    actors = content.select(F.explode(split_list("cast")).alias("actor"))
    return actors.agg(F.approx_count_distinct("actor", rsd).cast("double").alias("approx_actors"))


def distinct_actors_by_month_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, precision: int = 14
) -> DataFrame:
    """Estimated distinct performers on titles added from one month to another, for
    every two months with additions.

    One sketch a month is written and all ranges are answered from those, each by
    adding one more month to the range before it.  2 ** ``precision`` registers give
    a standard error of about 0.8 %."""
    out = claim_output(spark, output_dir or fresh_work_path(spark, "monthly_actors"))
    added = load_content(spark, data_dir).where("date_added IS NOT NULL")
    actors = added.select(F.trunc("date_added", "month").alias("month"), F.explode_outer(split_list("cast")).alias("actor"))
    actors.groupBy("month").agg(F.hll_sketch_agg("actor", precision).alias("sketch")).write.mode("overwrite").parquet(f"{out}/months")
    months = spark.read.parquet(f"{out}/months")
    # A row for each first month, holding the months from there on.
    later = months.select(F.col("month").alias("first_month")).join(months, F.col("month") >= F.col("first_month"))
    ranges = later.groupBy("first_month").agg(F.expr("""aggregate(
        sort_array(collect_list(struct(month, sketch))),
        struct(hll_sketch_agg(cast(NULL as string), {p}) as whole, cast(array() as array<struct<last_month: date, n: bigint>>) as found),
        (a, x) -> struct(hll_union(a.whole, x.sketch) as whole,
                         concat(a.found, array(struct(x.month as last_month, hll_sketch_estimate(hll_union(a.whole, x.sketch)) as n))) as found),
        a -> a.found)""".format(p=precision)).alias("found"))
    return ranges.select("first_month", F.explode("found").alias("r")).select("first_month", "r.last_month", F.col("r.n").cast("double").alias("approx_actors"))


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000, tolerance: float = 0.01
) -> DataFrame:
    """Quartiles and 90th percentile of film minutes from one quantile sketch
    (rank error at most n/accuracy).

    Minutes are integers with many ties, so the count of values <= the
    sketch value can overshoot the target rank ceil(p*n) by the size of a
    tie.  A second pass counts, for each sketch value q, the values < q and
    <= q; when q overshoots by more than ``tolerance * n`` but q - 1 is
    within it, q - 1 is returned.  The answers stay non-decreasing in p."""
    films = load_content(spark, data_dir).where((F.col("type") == "Movie") & F.col("duration_min").isNotNull())
    ps = [0.25, 0.5, 0.75, 0.9]
    q = approx_quantiles(films, "duration_min", ps, accuracy).select(
        F.col("p").cast("double").alias("p"), F.col("value").cast("int").alias("q")
    )
    counted = (
        films.select(F.col("duration_min").alias("x"))
        .crossJoin(F.broadcast(q))
        .groupBy("p", "q")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("x") < F.col("q")).alias("lt"),
            F.count_if(F.col("x") <= F.col("q")).alias("le"),
        )
    )
    target = F.ceil(F.col("p").cast("decimal(12,10)") * F.col("n").cast("decimal(20,0)"))
    tol = F.lit(tolerance) * F.col("n")
    pick = F.when(F.abs(F.col("le") - target) <= tol, F.col("q")).when(
        F.abs(F.col("lt") - target) <= tol, F.col("q") - 1
    ).otherwise(F.col("q"))
    chosen = counted.select("p", pick.cast("int").alias("minutes"))
    # No films: every p with NULL minutes.
    return q.select("p").join(chosen, "p", "left").select("p", "minutes")


def catalog_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per type, country, category and release decade, with all subtotals."""
    return summary_cube(read_table(spark, data_dir, "titles"))


def ratings_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content type and rating text (exact; NULL is its own value): the
    number of titles, their share of the type's titles, and whether the
    rating text looks like a running time ('74 min'), a sign of fields
    shifted by one column in the export."""
    content = load_content(spark, data_dir)
    counts = content.groupBy("type", "rating").agg(F.count(F.lit(1)).alias("nb_titles"))
    totals = counts.groupBy("type").agg(F.sum("nb_titles").alias("_total"))
    return counts.join(totals, "type").select(
        "type",
        "rating",
        "nb_titles",
        (F.col("nb_titles") / F.col("_total")).cast("double").alias("share"),
        F.coalesce(F.col("rating").rlike(r"^[0-9]+ ?min$"), F.lit(False)).alias("looks_like_duration"),
    )


def country_additions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles added per country (pieces of the country list, exact text,
    empty pieces dropped) and calendar year of addition, counting each row
    once per distinct country it lists."""
    content = load_content(spark, data_dir).where(F.col("date_added").isNotNull())
    countries = F.array_distinct(F.filter(split_list("country"), lambda x: x != ""))
    entries = content.select(F.year("date_added").alias("year"), F.explode(countries).alias("country"))
    return entries.groupBy("country", "year").agg(F.count(F.lit(1)).alias("nb_added"))


# ----------------------------------------------------- reference SQL (DuckDB)

_CONTENT = "SELECT * FROM titles WHERE type IN ('Movie', 'TV Show')"
_DATED = (
    "SELECT *, CAST(try_strptime(regexp_replace(date_added, '^\\s+|\\s+$', '', 'g'), '%B %d, %Y') AS DATE) AS d "
    "FROM titles WHERE type IN ('Movie', 'TV Show')"
)

TOP_COUNTRIES_BY_TYPE_SQL = f"""
WITH c AS ({_CONTENT}),
e AS (SELECT type, unnest(string_split(country, ', ')) AS country FROM c WHERE country IS NOT NULL),
g AS (SELECT type, country, count(*) AS nb_titles FROM e GROUP BY type, country),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY type ORDER BY nb_titles DESC) AS INTEGER) AS rank FROM g)
SELECT type, country, nb_titles, rank FROM r WHERE rank <= 3
"""

ACTOR_STATS_SQL = f"""
WITH c AS ({_CONTENT}),
e AS (SELECT show_id, type, listed_in, unnest(string_split("cast", ', ')) AS actor FROM c WHERE "cast" IS NOT NULL),
s AS (SELECT actor, count(DISTINCT show_id) AS total_contents,
             count(*) FILTER (WHERE type = 'Movie') AS nb_movies,
             count(*) FILTER (WHERE type = 'TV Show') AS nb_tv_shows
      FROM e GROUP BY actor),
g AS (SELECT actor, count(DISTINCT genre) AS genre_diversity
      FROM (SELECT actor, unnest(string_split(listed_in, ', ')) AS genre FROM e WHERE listed_in IS NOT NULL)
      GROUP BY actor)
SELECT s.actor, total_contents, nb_movies, nb_tv_shows, genre_diversity FROM s LEFT JOIN g USING (actor)
"""

ACTOR_PAIRS_SQL = f"""
WITH c AS ({_CONTENT}),
e AS (SELECT show_id, unnest(string_split("cast", ', ')) AS actor FROM c WHERE "cast" IS NOT NULL)
SELECT a.actor AS actor_1, b.actor AS actor_2, count(*) AS nb_collaborations
FROM e a JOIN e b ON a.show_id = b.show_id AND a.actor < b.actor
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10
"""

YEARLY_ADDITIONS_TREND_SQL = f"""
WITH c AS ({_DATED}),
y AS (SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS nb_added FROM c WHERE d IS NOT NULL GROUP BY 1),
f AS (SELECT regr_slope(nb_added, year) AS b, regr_intercept(nb_added, year) AS a, count(*) AS k, avg(nb_added) AS m FROM y)
SELECT year, nb_added, CASE WHEN k = 1 THEN m ELSE a + b * year END AS regression_trend
FROM y, f ORDER BY year
"""

AVG_RELEASES_PER_YEAR_SQL = f"""
WITH c AS ({_DATED}),
g AS (SELECT release_year, count(*) AS n FROM c WHERE d IS NOT NULL GROUP BY release_year)
SELECT CAST(avg(n) AS DOUBLE) AS avg_productions FROM g
"""

DIRECTOR_STATS_SQL = f"""
WITH c AS ({_DATED})
SELECT director, count(DISTINCT show_id) AS total_contents,
       count(*) FILTER (WHERE type = 'Movie') AS nb_movies,
       count(*) FILTER (WHERE type = 'TV Show') AS nb_tv_shows,
       min(d) AS first_added, max(d) AS last_added
FROM c WHERE director IS NOT NULL GROUP BY director
"""

TOP_GENRES_BY_COUNTRY_SQL = f"""
WITH c AS ({_CONTENT}),
e1 AS (SELECT unnest(string_split(country, ', ')) AS country, listed_in FROM c WHERE country IS NOT NULL),
e AS (SELECT country, unnest(string_split(listed_in, ', ')) AS category FROM e1 WHERE listed_in IS NOT NULL),
g AS (SELECT country, category, count(*) AS nb_titles FROM e GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY country ORDER BY nb_titles DESC) AS INTEGER) AS rank FROM g)
SELECT country, category, nb_titles, rank FROM r WHERE rank <= 3
"""

ACTOR_TOP_GENRE_SQL = f"""
WITH c AS ({_CONTENT}),
e1 AS (SELECT unnest(string_split("cast", ', ')) AS actor, listed_in FROM c WHERE "cast" IS NOT NULL),
e AS (SELECT actor, unnest(string_split(listed_in, ', ')) AS category FROM e1 WHERE actor <> '' AND listed_in IS NOT NULL),
g AS (SELECT actor, category, count(*) AS n_titles FROM e GROUP BY 1, 2)
SELECT actor, category, n_titles FROM (
  SELECT *, row_number() OVER (PARTITION BY actor ORDER BY n_titles DESC, category) AS rn FROM g) WHERE rn = 1
"""

COUNTRY_COPRODUCTION_PAIRS_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, country FROM ({_CONTENT}) WHERE country IS NOT NULL),
e AS (SELECT DISTINCT rid, x FROM (SELECT rid, unnest(string_split(country, ', ')) AS x FROM c) WHERE x <> '')
SELECT a.x AS country_1, b.x AS country_2, count(*) AS nb_titles
FROM e a JOIN e b ON a.rid = b.rid AND a.x < b.x GROUP BY 1, 2
"""

CATEGORY_COOCCURRENCE_PAIRS_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, listed_in FROM ({_CONTENT}) WHERE listed_in IS NOT NULL),
e AS (SELECT DISTINCT rid, x FROM (SELECT rid, unnest(string_split(listed_in, ', ')) AS x FROM c) WHERE x <> '')
SELECT a.x AS category_1, b.x AS category_2, count(*) AS nb_titles
FROM e a JOIN e b ON a.rid = b.rid AND a.x < b.x GROUP BY 1, 2
"""

MONTHLY_ADDITIONS_SQL = f"""
WITH c AS ({_DATED})
SELECT type, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS nb_added
FROM c WHERE d IS NOT NULL GROUP BY 1, 2, 3
"""

ADDITIONS_TREND_BY_TYPE_SQL = f"""
WITH c AS ({_DATED}),
y AS (SELECT type, CAST(year(d) AS INTEGER) AS year, count(*) AS nb_added FROM c WHERE d IS NOT NULL GROUP BY 1, 2),
f AS (SELECT type, regr_slope(nb_added, year) AS b, regr_intercept(nb_added, year) AS a, count(*) AS k,
             avg(nb_added) AS m FROM y GROUP BY type)
SELECT y.type, year, nb_added, CASE WHEN k = 1 THEN m ELSE a + b * year END AS regression_trend
FROM y JOIN f USING (type)
"""

CATALOG_DURATION_PROFILE_SQL = f"""
WITH c AS ({_CONTENT}),
n AS (SELECT type,
        CASE WHEN contains(duration, 'min') THEN TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)', 1), '') AS INTEGER) END AS m,
        CASE WHEN contains(duration, 'Season') THEN TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)', 1), '') AS INTEGER) END AS s
      FROM c)
SELECT type, count(*) AS n_rows, count(m) AS n_minutes, CAST(avg(m) AS DOUBLE) AS avg_minutes,
       min(m) AS min_minutes, max(m) AS max_minutes, count(s) AS n_seasons,
       CAST(avg(s) AS DOUBLE) AS avg_seasons, min(s) AS min_seasons, max(s) AS max_seasons
FROM n GROUP BY type
"""

CATALOG_NORMALIZE_SQL = """
SELECT show_id, type, title, director, "cast", country,
       CAST(try_strptime(regexp_replace(date_added, '^\\s+|\\s+$', '', 'g'), '%B %d, %Y') AS DATE) AS date_added,
       release_year, rating, duration, string_split(listed_in, ', ') AS listed_in, description,
       CASE WHEN contains(duration, 'min') THEN TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)', 1), '') AS INTEGER) END AS duration_min,
       CASE WHEN contains(duration, 'Season') THEN TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+)', 1), '') AS INTEGER) END AS duration_season
FROM titles
"""

CATALOG_SUMMARY_CUBE_SQL = """
WITH r AS (SELECT show_id, [type, NULL] AS types,
                  list_append(coalesce(string_split(country, ', '), []), NULL) AS countries,
                  list_append(coalesce(string_split(listed_in, ', '), []), NULL) AS categories,
                  CASE WHEN regexp_full_match(release_year, '[0-9]{4}')
                       THEN [CAST(release_year AS INTEGER) // 10 * 10, NULL] ELSE [NULL] END AS decades
           FROM titles WHERE type IN ('Movie', 'TV Show')),
a AS (SELECT show_id, unnest(types) AS type, countries, categories, decades FROM r),
b AS (SELECT show_id, type, unnest(countries) AS country, categories, decades FROM a),
c AS (SELECT show_id, type, country, unnest(categories) AS category, decades FROM b),
d AS (SELECT show_id, type, country, category, unnest(decades) AS decade FROM c)
SELECT type, country, category, decade, count(DISTINCT show_id) AS n_titles FROM d GROUP BY ALL
"""

RATINGS_BY_TYPE_SQL = f"""
WITH c AS ({_CONTENT}),
g AS (SELECT type, rating, count(*) AS nb_titles FROM c GROUP BY type, rating)
SELECT type, rating, nb_titles, CAST(nb_titles AS DOUBLE) / sum(nb_titles) OVER (PARTITION BY type) AS share,
       coalesce(regexp_matches(rating, '^[0-9]+ ?min$'), false) AS looks_like_duration
FROM g
"""

COUNTRY_ADDITIONS_BY_YEAR_SQL = f"""
WITH c AS ({_DATED}),
e AS (SELECT DISTINCT rid, year, x AS country FROM (
        SELECT row_number() OVER () AS rid, CAST(year(d) AS INTEGER) AS year, unnest(string_split(country, ', ')) AS x
        FROM c WHERE d IS NOT NULL AND country IS NOT NULL) WHERE x <> '')
SELECT country, year, count(*) AS nb_added FROM e GROUP BY 1, 2
"""
