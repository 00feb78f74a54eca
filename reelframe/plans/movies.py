"""Film metadata analyses over the movies table.

Genre text is a list of records in single-quoted literal style.  Two
readings are offered: the strict one (single or double quotes, apostrophes
inside double-quoted names survive) and the quote-swapping one, which turns
every single quote into a double quote before reading JSON and so drops any
row whose genre names contain an apostrophe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import genre_names, leading_year, parse_genres, substring_count, trim_space
from reelframe.operators.merge import consistent_records
from reelframe.operators.near_text import near_texts
from reelframe.operators.pairs import count_row_pairs
from reelframe.operators.ranking import top_k, winner_per_group
from reelframe.operators.trend import trend_coefficients
from reelframe.session import claim_output, fresh_work_path
from reelframe.sources.tables import MOVIE_COLUMNS, read_table

_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def with_year(movies: DataFrame) -> DataFrame:
    """Adds ``year``: the leading four digits of release_date as text."""
    return movies.withColumn("year", leading_year("release_date"))


def has_year(c: str = "year"):
    """The leading year was found (neither NULL nor empty)."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def decade_of(year_text: str = "year"):
    """The year rounded down to a multiple of ten."""
    y = F.col(year_text).try_cast("int")
    return (y - y % 10).cast("int")


def typed_films(movies: DataFrame) -> DataFrame:
    """Release date as a date, year as a number and genres as records; what can't
    be read becomes NULL."""
    year = leading_year("release_date")
    return movies.select(
        "id",
        "original_title",
        F.when(F.col("release_date").rlike(_ISO_DATE), F.try_to_date("release_date", "yyyy-MM-dd")).alias(
            "release_date"
        ),
        F.when(year != "", year.try_cast("int")).alias("year"),
        parse_genres("genres").alias("genres"),
    )


def release_years(movies: DataFrame) -> DataFrame:
    """id, original_title and the leading year of each record."""
    return with_year(movies).select("id", "original_title", "year")


def genre_counts(movies: DataFrame, swap_quotes: bool) -> DataFrame:
    """Entries per genre name over every parsed genre list, most frequent first."""
    parsed = movies.select(F.explode(parse_genres("genres", swap_quotes)).alias("g"))
    counts = parsed.groupBy(F.col("g.name").alias("genre")).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), "genre")


def films_with_many_genres(movies: DataFrame, minimum: float = 3.0) -> DataFrame:
    """Records whose genre text mentions 'name' at least ``minimum`` times."""
    counted = movies.select("id", "original_title", substring_count("genres", "name").alias("nb_genres"))
    return counted.where(F.col("nb_genres") >= minimum)


def top_years(movies: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` years with the most records (ties by year)."""
    years = with_year(movies).where(has_year())
    counts = years.groupBy("year").agg(F.count(F.lit(1)).alias("nb_films"))
    return top_k(counts, [F.desc("nb_films"), F.asc("year")], k)


def decade_leaders_paired(movies: DataFrame) -> DataFrame:
    """Every record paired with every record of the same id (itself
    included); genres from the first, decade from the second.

    Counted without materialising the pairs: per id, genre multiplicities
    times decade multiplicities, so an id on k rows costs k + k rows, not
    k * k, and a hot id is pre-aggregated before the join."""
    keyed = movies.where(F.col("id").isNotNull())
    genres = (
        keyed.select("id", F.explode(parse_genres("genres")).alias("g"))
        .groupBy("id", F.col("g.name").alias("genre"))
        .agg(F.count(F.lit(1)).alias("ng"))
    )
    decades = (
        with_year(keyed).where(has_year())
        .groupBy("id", decade_of().alias("decade"))
        .agg(F.count(F.lit(1)).alias("nd"))
    )
    entries = (
        genres.join(decades, "id")
        .groupBy("decade", "genre")
        .agg(F.sum(F.col("ng") * F.col("nd")).cast("bigint").alias("nb_films"))
    )
    return winner_per_group(entries, ["decade"], "nb_films", "genre").select("decade", "genre", "nb_films")


def id_lists(movies: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys`` with at least two rows: nb_versions (rows) and
    ids_list (ids of the rows, NULL ids left out, repeats kept, ascending).

    Rows are first collapsed to (keys, id) with a count (partial
    aggregation, before any shuffle), so repeated rows cost one list entry
    with a multiplicity until the final expansion.  NULL keys form a group."""
    per_id = movies.groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("k"))
    lists = per_id.groupBy(*keys).agg(
        F.sum("k").cast("bigint").alias("nb_versions"),
        F.sort_array(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("id", "k")))).alias("_ik"),
    )
    expanded = F.flatten(F.transform("_ik", lambda x: F.array_repeat(x.getField("id"), x.getField("k").cast("int"))))
    return lists.where(F.col("nb_versions") >= 2).withColumn("ids_list", expanded).drop("_ik")


def duplicates_by_title(movies: DataFrame) -> DataFrame:
    return id_lists(movies, ["original_title"]).select("original_title", "nb_versions", "ids_list")


# ------------------------------------------------------------------ queries


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def movie_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed film records: date, numeric year and parsed genre records."""
    return typed_films(_movies(spark, data_dir))


def film_master_publish(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One typed record per film id whose rows are all copies of each other.

    Writes the master table and, beside it, all rows set aside: those without an
    id and those of ids with two or more different records, none of which is
    preferred.  A rerun into the same folder replaces both."""
    movies = _movies(spark, data_dir).select(*MOVIE_COLUMNS)
    out = claim_output(spark, output_dir or fresh_work_path(spark, "films"))
    records = consistent_records(movies, "id").checkpoint()
    master, aside = records.where("consistent").select("id", "record.*"), records.where("NOT consistent").select("id")
    typed_films(master).write.mode("overwrite").parquet(f"{out}/master")
    movies.where("id IS NULL").unionByName(movies.join(aside, "id", "left_semi")).write.mode("overwrite").parquet(f"{out}/quarantine")
    return typed_films(master)


def release_year_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film record with the leading four-digit year of its release date."""
    return release_years(_movies(spark, data_dir))


def genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre entry counts, reading genres after swapping quotes (lossy)."""
    return genre_counts(_movies(spark, data_dir), swap_quotes=True)


def genre_frequency_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre entry counts, reading single- or double-quoted strings."""
    return genre_counts(_movies(spark, data_dir), swap_quotes=False)


def multi_genre_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose genre text mentions 'name' at least three times."""
    return films_with_many_genres(_movies(spark, data_dir))


def multi_genre_films_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with at least three parsed genre elements."""
    m = _movies(spark, data_dir)
    n = F.size(parse_genres("genres")).cast("double")
    parsed = m.select("id", "original_title", F.when(parse_genres("genres").isNotNull(), n).alias("nb_genres"))
    return parsed.where(F.col("nb_genres") >= 3.0)


def top_release_years(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` release years with the most film records."""
    return top_years(_movies(spark, data_dir), k)


def top_genre_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent genre per decade, with records paired by id."""
    return decade_leaders_paired(_movies(spark, data_dir))


def top_genre_per_decade_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent genre per decade, each record counted once."""
    m = with_year(_movies(spark, data_dir)).where(has_year())
    entries = (
        m.select(decade_of().alias("decade"), F.explode(parse_genres("genres")).alias("g"))
        .groupBy("decade", F.col("g.name").alias("genre"))
        .agg(F.count(F.lit(1)).alias("nb_films"))
    )
    return winner_per_group(entries, ["decade"], "nb_films", "genre").select("decade", "genre", "nb_films")


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact titles on two or more records, with the sorted ids."""
    return duplicates_by_title(_movies(spark, data_dir))


def duplicate_titles_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records sharing a title up to case and surrounding spaces, and a year."""
    m = with_year(_movies(spark, data_dir)).where(F.col("original_title").isNotNull() & has_year())
    keyed = m.withColumn("norm_title", F.lower(trim_space("original_title")))
    lists = id_lists(keyed, ["norm_title", "year"])
    spellings = keyed.groupBy("norm_title", "year").agg(F.count_distinct("original_title").alias("n_spellings"))
    return lists.join(spellings, ["norm_title", "year"]).select(
        "norm_title", "year", "nb_versions", "n_spellings", "ids_list"
    )


def genre_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of genres on the same record, with record counts."""
    m = _movies(spark, data_dir)
    members = genre_names(parse_genres("genres"))
    return count_row_pairs(m.where(members.isNotNull()), members, "genre_1", "genre_2", "nb_films")


def genre_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, a least-squares line of records per release year."""
    m = with_year(_movies(spark, data_dir)).where(has_year())
    names = F.array_distinct(F.filter(genre_names(parse_genres("genres")), lambda x: x.isNotNull()))
    per_year = (
        m.select(F.col("year").try_cast("int").alias("year"), F.explode(names).alias("genre"))
        .groupBy("genre", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    coef = trend_coefficients(per_year, "year", "n", ["genre"])
    return coef.where(F.col("n_points") >= 2).select(
        "genre", F.col("n_points").alias("n_years"), "slope", "intercept"
    )


def genre_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose non-NULL genre text cannot be read as genre records."""
    m = _movies(spark, data_dir)
    return m.where(F.col("genres").isNotNull() & parse_genres("genres").isNull()).select(
        "id", "original_title", "genres"
    )


def movie_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film records occurring more than once, with their copy counts."""
    m = _movies(spark, data_dir)
    cols = ["id", "original_title", "release_date", "genres"]
    return m.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)


def _titled_films(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct (show_id, match_title, year) of the catalog's films and (movie_id,
    match_title, year) of the film records."""
    titles = read_table(spark, data_dir, "titles")
    catalog = (
        titles.where((F.col("type") == "Movie") & F.col("title").isNotNull() & F.col("release_year").isNotNull())
        .select("show_id", F.lower(trim_space("title")).alias("match_title"), F.col("release_year").alias("year"))
        .distinct()
    )
    films = (
        _movies(spark, data_dir)
        .where(F.col("id").isNotNull() & F.col("original_title").isNotNull())
        .select(
            F.col("id").alias("movie_id"),
            F.lower(trim_space("original_title")).alias("match_title"),
            leading_year("release_date").alias("year"),
        )
        .where(F.col("year") != "")
        .distinct()
    )
    return catalog, films


def catalog_movie_near_match(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Catalog films and film records of one year whose titles differ by at most one
    letter in ``n``, with the number of letters that differ."""
    catalog, films = _titled_films(spark, data_dir)
    titles = [side.select("year", F.col("match_title").alias("text")) for side in (catalog, films)]
    near = near_texts(*titles, "year", n).withColumnsRenamed({"one": "catalog_title", "other": "film_title"})
    return (
        catalog.withColumnRenamed("match_title", "catalog_title").join(near, ["year", "catalog_title"])
        .join(films.withColumnRenamed("match_title", "film_title"), ["year", "film_title"])
        .select("show_id", "movie_id", "catalog_title", "film_title", "year", "distance")
    )


def catalog_movie_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog films matched to film records by normalized title and year.

    Each side is reduced to its distinct (key, title, year) first, so
    repeated rows do not multiply the join."""
    catalog, films = _titled_films(spark, data_dir)
    return catalog.join(films, ["match_title", "year"]).select("show_id", "movie_id", "match_title", "year")


# ----------------------------------------------------- reference SQL (DuckDB)

_YEAR = "regexp_extract(release_date, '^([0-9]{4})', 1)"
# Genre text with single-quoted strings rewritten as double-quoted ones, then
# read as a JSON list of records when it is one.
_STRICT_JSON = "regexp_replace(genres, '''([^'']*)''|\"([^\"]*)\"', '\"\\1\\2\"', 'g')"
_SWAP_JSON = "replace(genres, '''', '\"')"


def _parse(json_text: str) -> str:
    return (
        f"CASE WHEN regexp_matches(genres, '^\\s*\\[.*\\]\\s*$', 's') AND json_valid({json_text}) "
        f"AND json_type({json_text}) = 'ARRAY' "
        f"THEN from_json({json_text}, '[{{\"id\":\"INTEGER\",\"name\":\"VARCHAR\"}}]') END"
    )


RELEASE_YEAR_EXTRACT_SQL = f"SELECT id, original_title, {_YEAR} AS year FROM movies"

GENRE_FREQUENCY_SQL = f"""
WITH p AS (SELECT {_parse(_SWAP_JSON)} AS g FROM movies),
e AS (SELECT unnest(g) AS x FROM p WHERE g IS NOT NULL)
SELECT x.name AS genre, count(*) AS count FROM e GROUP BY 1
"""

GENRE_FREQUENCY_STRICT_SQL = f"""
WITH p AS (SELECT {_parse(_STRICT_JSON)} AS g FROM movies),
e AS (SELECT unnest(g) AS x FROM p WHERE g IS NOT NULL)
SELECT x.name AS genre, count(*) AS count FROM e GROUP BY 1
"""

MULTI_GENRE_FILMS_SQL = """
SELECT id, original_title, CAST((length(genres) - length(replace(genres, 'name', ''))) / 4 AS DOUBLE) AS nb_genres
FROM movies WHERE (length(genres) - length(replace(genres, 'name', ''))) / 4 >= 3
"""

MULTI_GENRE_FILMS_PARSED_SQL = f"""
WITH p AS (SELECT id, original_title, {_parse(_STRICT_JSON)} AS g FROM movies)
SELECT id, original_title, CAST(len(g) AS DOUBLE) AS nb_genres FROM p WHERE g IS NOT NULL AND len(g) >= 3
"""

TOP_RELEASE_YEARS_SQL = f"""
SELECT year, count(*) AS nb_films FROM (SELECT {_YEAR} AS year FROM movies) WHERE year <> ''
GROUP BY year ORDER BY nb_films DESC, year LIMIT 5
"""

TOP_GENRE_PER_DECADE_SQL = f"""
WITH m AS (SELECT id, {_parse(_STRICT_JSON)} AS g FROM movies WHERE id IS NOT NULL),
w AS (SELECT id, CAST({_YEAR} AS INTEGER) AS y FROM movies WHERE id IS NOT NULL AND {_YEAR} <> ''),
e AS (SELECT CAST(w.y - w.y % 10 AS INTEGER) AS decade, unnest(m.g) AS x FROM m JOIN w USING (id) WHERE m.g IS NOT NULL),
c AS (SELECT decade, x.name AS genre, count(*) AS nb_films FROM e GROUP BY 1, 2)
SELECT decade, genre, nb_films FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY nb_films DESC, genre) AS rn FROM c) WHERE rn = 1
"""

TOP_GENRE_PER_DECADE_STRICT_SQL = f"""
WITH m AS (SELECT CAST({_YEAR} AS INTEGER) AS y, {_parse(_STRICT_JSON)} AS g FROM movies WHERE {_YEAR} <> ''),
e AS (SELECT CAST(y - y % 10 AS INTEGER) AS decade, unnest(g) AS x FROM m WHERE g IS NOT NULL),
c AS (SELECT decade, x.name AS genre, count(*) AS nb_films FROM e GROUP BY 1, 2)
SELECT decade, genre, nb_films FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY nb_films DESC, genre) AS rn FROM c) WHERE rn = 1
"""

DUPLICATE_TITLES_SQL = """
SELECT original_title, count(*) AS nb_versions,
       coalesce(list_sort(list(id) FILTER (WHERE id IS NOT NULL)), []) AS ids_list
FROM movies GROUP BY original_title HAVING count(*) >= 2
"""

DUPLICATE_TITLES_NORMALIZED_SQL = f"""
WITH m AS (SELECT id, original_title, lower(regexp_replace(original_title, '^\\s+|\\s+$', '', 'g')) AS norm_title,
                  {_YEAR} AS year FROM movies WHERE original_title IS NOT NULL AND {_YEAR} <> '')
SELECT norm_title, year, count(*) AS nb_versions, count(DISTINCT original_title) AS n_spellings,
       coalesce(list_sort(list(id) FILTER (WHERE id IS NOT NULL)), []) AS ids_list
FROM m GROUP BY 1, 2 HAVING count(*) >= 2
"""

GENRE_COOCCURRENCE_PAIRS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, {_parse(_STRICT_JSON)} AS g FROM movies),
e AS (SELECT DISTINCT rid, x.name AS n FROM (SELECT rid, unnest(g) AS x FROM p WHERE g IS NOT NULL) WHERE x.name IS NOT NULL)
SELECT a.n AS genre_1, b.n AS genre_2, count(*) AS nb_films FROM e a JOIN e b ON a.rid = b.rid AND a.n < b.n GROUP BY 1, 2
"""

GENRE_YEARLY_TREND_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, CAST({_YEAR} AS INTEGER) AS y, {_parse(_STRICT_JSON)} AS g
           FROM movies WHERE {_YEAR} <> ''),
e AS (SELECT DISTINCT rid, y, x.name AS genre FROM (SELECT rid, y, unnest(g) AS x FROM p WHERE g IS NOT NULL)
      WHERE x.name IS NOT NULL),
n AS (SELECT genre, y, count(*) AS n FROM e GROUP BY 1, 2)
SELECT genre, count(*) AS n_years, regr_slope(n, y) AS slope, regr_intercept(n, y) AS intercept
FROM n GROUP BY genre HAVING count(*) >= 2
"""

GENRE_PARSE_FAILURES_SQL = f"""
SELECT id, original_title, genres FROM movies WHERE genres IS NOT NULL AND ({_parse(_STRICT_JSON)}) IS NULL
"""

MOVIE_EXACT_DUPLICATES_SQL = """
SELECT id, original_title, release_date, genres, count(*) AS n_copies FROM movies
GROUP BY ALL HAVING count(*) >= 2
"""

CATALOG_MOVIE_MATCH_SQL = f"""
WITH c AS (SELECT DISTINCT show_id, lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS match_title, release_year AS year
           FROM titles WHERE type = 'Movie' AND title IS NOT NULL AND release_year IS NOT NULL),
f AS (SELECT DISTINCT id AS movie_id, lower(regexp_replace(original_title, '^\\s+|\\s+$', '', 'g')) AS match_title,
             {_YEAR} AS year FROM movies WHERE id IS NOT NULL AND original_title IS NOT NULL AND {_YEAR} <> '')
SELECT show_id, movie_id, match_title, year FROM c JOIN f USING (match_title, year)
"""

MOVIE_NORMALIZE_SQL = f"""
SELECT id, original_title,
       CASE WHEN regexp_matches(release_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
       TRY_CAST(NULLIF({_YEAR}, '') AS INTEGER) AS year,
       {_parse(_STRICT_JSON)} AS genres
FROM movies
"""

CATALOG_MOVIE_NEAR_MATCH_SQL = CATALOG_MOVIE_MATCH_SQL[: CATALOG_MOVIE_MATCH_SQL.index("SELECT show_id, movie_id")] + """
SELECT show_id, movie_id, c.match_title AS catalog_title, f.match_title AS film_title, year,
       levenshtein(c.match_title, f.match_title) AS distance
FROM c JOIN f USING (year) WHERE distance * 5 <= greatest(length(c.match_title), length(f.match_title))
"""

FILM_MASTER_PUBLISH_SQL = "WITH clean AS (SELECT id FROM (SELECT DISTINCT * FROM movies WHERE id IS NOT NULL) GROUP BY id HAVING count(*) = 1), " + (
    "typed AS (" + MOVIE_NORMALIZE_SQL.strip() + ") SELECT DISTINCT * FROM typed JOIN clean USING (id)"
)
