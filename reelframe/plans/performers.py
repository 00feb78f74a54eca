"""People credited in the catalog: who appears with whom, and a directory.

A show's performer set is the union of the non-empty cast pieces of all
its rows; repeated rows and repeated names do not add weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions import normal_name, split_list
from reelframe.operators.graph import connected_components, core_levels
from reelframe.operators.influence import node_influence
from reelframe.operators.pairs import count_key_pairs
from reelframe.operators.ranking import top_k
from reelframe.operators.similar import most_similar
from reelframe.plans.catalog import CONTENT_TYPES
from reelframe.session import checkpoint_root, claim_output, fresh_work_path
from reelframe.sources.tables import publish_keyed_table, read_table


def performer_memberships(titles: DataFrame) -> DataFrame:
    """Distinct (show_id, actor) over the rows given."""
    return distinct_pieces(titles, "cast", "actor")


def distinct_pieces(titles: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct (show_id, ``name``) for the non-empty pieces of a list column."""
    pieces = F.filter(split_list(column), lambda x: x != "")
    return titles.select("show_id", F.explode(pieces).alias(name)).distinct()


def collaboration_edges(memberships: DataFrame) -> DataFrame:
    return count_key_pairs(memberships, "show_id", "actor", "actor_1", "actor_2", "n_titles", weighted=False)


def numbered_links(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(actor, node) with a number for each performer, and the links between those
    numbers as (src, dst, weight); numbers are far lighter to pair up than names."""
    checkpoint_root(memberships.sparkSession)
    names = memberships.select("actor").distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
    edges = collaboration_edges(memberships.join(names, "actor").select("show_id", F.col("node").alias("actor")))
    return names, edges.select(F.col("actor_1").alias("src"), F.col("actor_2").alias("dst"), F.col("n_titles").alias("weight"))


def people_directory(titles: DataFrame) -> DataFrame:
    """One row per person credited as performer or director.

    Spellings that differ in case or white space are one person, shown by the
    spelling on the most titles.  Credits are reduced to one row for each person
    and title before they are counted, so a busy person is spread over all tasks
    until then."""
    year = F.when(F.col("release_year").rlike(r"\A[0-9]{4}\z"), F.col("release_year").cast("int"))
    acting = F.transform(split_list("cast"), lambda n: F.struct(n.alias("name"), F.lit(1).alias("acted"), F.lit(0).alias("directed")))
    directing = F.array(F.struct(F.col("director").alias("name"), F.lit(0).alias("acted"), F.lit(1).alias("directed")))
    credits = (
        titles.select("show_id", year.alias("year"), F.explode(F.concat(F.coalesce(acting, F.array()), directing)).alias("credit"))
        .select("show_id", "year", "credit.*").withColumn("person", normal_name("name")).where("person != ''")
    )
    per_title = credits.groupBy("person", "show_id").agg(
        F.max("acted").alias("acted"), F.max("directed").alias("directed"), F.min("year").alias("first"), F.max("year").alias("last")
    )
    counts = per_title.groupBy("person").agg(
        F.sum("acted").cast("bigint").alias("n_acted"), F.sum("directed").cast("bigint").alias("n_directed"),
        F.count(F.lit(1)).alias("n_titles"), F.min("first").alias("first_year"), F.max("last").alias("last_year"),
    )
    spellings = credits.select("person", "name", "show_id").distinct().groupBy("person", "name").agg(F.count(F.lit(1)).alias("n"))
    names = spellings.groupBy("person").agg(
        F.min(F.struct(-F.col("n"), "name")).getField("name").alias("name"), F.count(F.lit(1)).alias("n_spellings")
    )
    return names.join(counts, "person").select(
        "person", "name", "n_spellings", "n_acted", "n_directed", "n_titles", "first_year", "last_year"
    )


def _titles(spark: SparkSession, data_dir: str, content_only: bool = False) -> DataFrame:
    t = read_table(spark, data_dir, "titles")
    return t.where(F.col("type").isin(*CONTENT_TYPES)) if content_only else t


def actor_collaboration_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every co-starring pair with the number of distinct shared titles."""
    return collaboration_edges(performer_memberships(_titles(spark, data_dir)))


def actor_pairs_by_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pairs sharing the most distinct titles (content types only)."""
    edges = collaboration_edges(performer_memberships(_titles(spark, data_dir, content_only=True)))
    return top_k(edges, [F.desc("n_titles"), F.asc("actor_1"), F.asc("actor_2")], k)


def actor_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per performer: distinct titles and distinct co-stars."""
    members = performer_memberships(_titles(spark, data_dir))
    titles_per_actor = members.groupBy("actor").agg(F.count(F.lit(1)).alias("n_titles"))
    edges = collaboration_edges(members)
    ends = edges.select(F.col("actor_1").alias("actor")).unionAll(edges.select(F.col("actor_2").alias("actor")))
    costars = ends.groupBy("actor").agg(F.count(F.lit(1)).alias("n_costars"))
    return titles_per_actor.join(costars, "actor", "left").select(
        "actor", "n_titles", F.coalesce(F.col("n_costars"), F.lit(0)).cast("bigint").alias("n_costars")
    )


def actor_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each performer with the smallest name of its connected group."""
    members = performer_memberships(_titles(spark, data_dir))
    return connected_components(members, "show_id", "actor", "component")


def actor_influence(spark: SparkSession, data_dir: str, damping: float = 0.85, error: float = 1e-4) -> DataFrame:
    """How central each performer is: links to central performers count for more,
    and so do links over many shared titles.  Values sum to 1."""
    names, links = numbered_links(performer_memberships(_titles(spark, data_dir)))
    return names.join(node_influence(links, damping, error), "node").select("actor", "influence")


def actor_core_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each performer sits in the tightly connected part of the network;
    0 for one who never shares a title."""
    names, links = numbered_links(performer_memberships(_titles(spark, data_dir)))
    return names.join(core_levels(links), "node", "left").select("actor", F.coalesce("core", F.lit(0)).alias("core"))


def similar_titles(spark: SparkSession, data_dir: str, k: int = 5, frequent: int = 200) -> DataFrame:
    """For every title the ``k`` others sharing the most performers, then the most
    categories.  Performers on more than ``frequent`` titles are counted without
    pairing their titles."""
    titles = _titles(spark, data_dir)
    members = distinct_pieces(titles, "cast", "member").withColumnRenamed("show_id", "item")
    tags = distinct_pieces(titles, "listed_in", "tag").withColumnRenamed("show_id", "item")
    found = most_similar(members, tags, k, frequent)
    return found.select(
        F.col("item").alias("show_id"), "rank", F.col("other").alias("similar_show_id"),
        F.col("n_members").cast("bigint").alias("shared_actors"), F.col("n_tags").cast("bigint").alias("shared_categories"),
    )


def people_directory_publish(spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 64) -> DataFrame:
    """Everyone credited in the catalog with their titles, as a table keyed by person.

    With the ``output_dir`` of an earlier call only buckets with changed rows are
    written again; without one the table gets a new folder."""
    out = claim_output(spark, output_dir or fresh_work_path(spark, "people"))
    return publish_keyed_table(people_directory(_titles(spark, data_dir)), f"{out}/people", "person", buckets)


# ----------------------------------------------------- reference SQL (DuckDB)

_MEMBERS = """m AS (SELECT DISTINCT show_id, actor FROM (
    SELECT show_id, unnest(string_split("cast", ', ')) AS actor FROM titles WHERE "cast" IS NOT NULL{extra}) WHERE actor <> '')"""

ACTOR_COLLABORATION_EDGES_SQL = "WITH " + _MEMBERS.format(extra="") + """
SELECT a.actor AS actor_1, b.actor AS actor_2, count(*) AS n_titles
FROM m a JOIN m b ON a.show_id = b.show_id AND a.actor < b.actor GROUP BY 1, 2
"""

ACTOR_PAIRS_BY_TITLES_SQL = "WITH " + _MEMBERS.format(extra=" AND type IN ('Movie', 'TV Show')") + """
SELECT a.actor AS actor_1, b.actor AS actor_2, count(*) AS n_titles
FROM m a JOIN m b ON a.show_id = b.show_id AND a.actor < b.actor GROUP BY 1, 2
ORDER BY 3 DESC, 1, 2 LIMIT 10
"""

ACTOR_DEGREE_SQL = "WITH " + _MEMBERS.format(extra="") + """,
e AS (SELECT DISTINCT a.actor AS x, b.actor AS y FROM m a JOIN m b ON a.show_id = b.show_id AND a.actor <> b.actor),
t AS (SELECT actor, count(*) AS n_titles FROM m GROUP BY actor),
c AS (SELECT x AS actor, count(*) AS n_costars FROM e GROUP BY x)
SELECT actor, n_titles, coalesce(n_costars, 0) AS n_costars FROM t LEFT JOIN c USING (actor)
"""

SIMILAR_TITLES_SQL = "WITH " + _MEMBERS.format(extra="") + """,
c AS (SELECT DISTINCT show_id, category FROM (
    SELECT show_id, unnest(string_split(listed_in, ', ')) AS category FROM titles) WHERE category <> ''),
a AS (SELECT x.show_id, y.show_id AS other, count(*) AS actors FROM m x JOIN m y ON x.actor = y.actor AND x.show_id <> y.show_id GROUP BY 1, 2),
b AS (SELECT a.show_id, a.other, any_value(actors) AS actors, count(y.category) AS categories
      FROM a LEFT JOIN c x ON x.show_id = a.show_id LEFT JOIN c y ON y.show_id = a.other AND y.category = x.category GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY actors DESC, categories DESC, other) AS rank FROM b)
SELECT show_id, rank, other, actors, categories FROM r WHERE rank <= 5
"""

PEOPLE_DIRECTORY_PUBLISH_SQL = r"""
WITH c AS (SELECT show_id, release_year, unnest(string_split("cast", ', ')) AS name, true AS acted FROM titles
           UNION ALL SELECT show_id, release_year, director, false FROM titles),
n AS (SELECT *, lower(trim(regexp_replace(name, '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS person,
             CASE WHEN regexp_full_match(release_year, '[0-9]{4}') THEN CAST(release_year AS INTEGER) END AS year FROM c),
s AS (SELECT person, name, count(DISTINCT show_id) AS n FROM n GROUP BY ALL),
best AS (SELECT person, name FROM s QUALIFY row_number() OVER (PARTITION BY person ORDER BY n DESC, name) = 1)
SELECT person, any_value(best.name) AS name, count(DISTINCT n.name) AS n_spellings,
       count(DISTINCT show_id) FILTER (WHERE acted) AS n_acted, count(DISTINCT show_id) FILTER (WHERE NOT acted) AS n_directed,
       count(DISTINCT show_id) AS n_titles, min(year) AS first_year, max(year) AS last_year
FROM n JOIN best USING (person) WHERE person <> '' GROUP BY person
"""
