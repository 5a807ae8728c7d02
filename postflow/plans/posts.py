"""Reports over the current cleaned posts (the output of the daily batch clean)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.text import split_tags, url_host, word_set
from postflow.operators.components import connected_components
from postflow.operators.quantiles import exact_medians
from postflow.operators.rows import preview_rows
from postflow.operators.similarity import similar_groups, similar_pairs
from postflow.plans.lake import CLEANED_LAKE_SCHEMA, clean_lake_from
from postflow.session import run_folder
from postflow.sources.tables import read_table

def _by_followers() -> list[F.Column]:
    return [F.col("follower_count").desc(), F.col("unique_id").asc_nulls_last(), F.col("object_key").asc()]


def cleaned_posts(spark: SparkSession, root: str) -> DataFrame:
    return clean_lake_from(read_table(spark, root, "lake_objects"), "exact")


def category_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current posts per category (NULL its own group), split by media type."""
    posts = cleaned_posts(spark, root)
    media = F.col("is_image_or_video")
    return posts.groupBy("category").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(media == "image").alias("image_posts"),
        F.count_if(media == "video").alias("video_posts"),
        F.count_if(media.isNull() | ~media.isin("image", "video")).alias("other_media_posts"),
    )


def top_followed_posts(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` current posts with the most followers, ranked."""
    posts = cleaned_posts(spark, root).where(F.col("follower_count").isNotNull())
    top = preview_rows(posts, _by_followers(), n)
    return top.select("rank", "object_key", "unique_id", "category", "title", "follower_count")


def top_posts_per_category(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Within each category, the ``n`` current posts with the most followers."""
    posts = cleaned_posts(spark, root).where(F.col("category").isNotNull() & F.col("follower_count").isNotNull())
    # A rank filter over a window becomes a per-task group limit before the shuffle.
    ranked = posts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("category").orderBy(*_by_followers())).cast("int")
    )
    return ranked.where(F.col("rank") <= n).select("category", "rank", "object_key", "unique_id", "follower_count")


def post_tags(posts: DataFrame) -> DataFrame:
    """(object_key, tag) once per distinct tag of each post."""
    return posts.select("object_key", F.explode(split_tags(F.col("tag_list"))).alias("tag"))


def top_tags(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The ``n`` tags carried by the most current posts."""
    counts = post_tags(cleaned_posts(spark, root)).groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    top = preview_rows(counts, [F.col("posts").desc(), F.col("tag").asc()], n)
    return top.select("rank", "tag", "posts")


def tag_pair_counts(spark: SparkSession, root: str, min_posts: int = 2) -> DataFrame:
    """Unordered pairs of tags carried together by at least ``min_posts`` current posts."""
    posts = cleaned_posts(spark, root).select(F.array_sort(split_tags(F.col("tag_list"))).alias("tags"))
    tags = F.col("tags")
    pairs = F.flatten(
        F.transform(
            tags,
            lambda x, i: F.transform(
                F.slice(tags, i + 2, F.greatest(F.size(tags) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")),
            ),
        )
    )
    exploded = posts.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
    counts = exploded.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))
    return counts.where(F.col("posts") >= min_posts)


def image_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current posts per media host, and how many of them are video files."""
    posts = cleaned_posts(spark, root)
    hosted = posts.select(url_host(F.col("image_src")).alias("host"), "image_src").where(F.col("host").isNotNull())
    return hosted.groupBy("host").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("image_src").endswith(".mp4")).alias("video_files")
    )


def duplicate_content_posts(spark: SparkSession, root: str) -> DataFrame:
    """Media files used by two or more post ids, with those ids."""
    posts = cleaned_posts(spark, root).where(F.col("unique_id").isNotNull() & F.col("image_src").isNotNull())
    pairs = posts.select("image_src", "unique_id").distinct()
    grouped = pairs.groupBy("image_src").agg(
        F.count(F.lit(1)).alias("posts"), F.array_sort(F.collect_list("unique_id")).alias("unique_ids")
    )
    return grouped.where(F.col("posts") >= 2)


def approx_follower_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile follower count per category (rank error ~1/accuracy)."""
    posts = cleaned_posts(spark, root).where(F.col("category").isNotNull() & F.col("follower_count").isNotNull())
    q = posts.groupBy("category").agg(
        F.percentile_approx("follower_count", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "category",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def exact_follower_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact median follower count per category, with the number of posts it is taken from."""
    return exact_medians(cleaned_posts(spark, root), "category", "follower_count").withColumnRenamed("rows", "posts")


def near_duplicate_descriptions(
    spark: SparkSession, root: str, min_words: int = 10, min_jaccard: float = 0.9
) -> DataFrame:
    """Pairs of current posts whose description word sets overlap by at least ``min_jaccard``."""
    posts = cleaned_posts(spark, root).select("object_key", word_set(F.col("description")).alias("words"))
    docs = posts.where(F.size("words") >= min_words)
    return similar_pairs(docs, "object_key", "words", min_jaccard)


def near_duplicate_description_groups(
    spark: SparkSession, root: str, min_words: int = 10, min_jaccard: float = 0.9
) -> DataFrame:
    """Each current post's group of posts with nearly the same description, named by its least object key."""
    posts = cleaned_posts(spark, root).select("object_key", word_set(F.col("description")).alias("words"))
    return similar_groups(posts.where(F.size("words") >= min_words), "object_key", "words", min_jaccard)


def duplicate_clusters_from(posts: DataFrame) -> DataFrame:
    ids = posts.where(F.col("unique_id").isNotNull())
    by_media = ids.where(F.col("image_src").isNotNull()).select(
        "unique_id", F.concat(F.lit("m:"), F.col("image_src")).alias("grp")
    )
    by_text = ids.where(F.col("title").isNotNull() & F.col("description").isNotNull()).select(
        "unique_id",
        F.concat(F.lit("t:"), F.sha2(F.to_json(F.struct("title", "description")), 256)).alias("grp"),
    )
    comps = connected_components(by_media.unionByName(by_text), "unique_id", "grp")
    return comps.where(F.col("component_size") >= 2).select(
        F.col("item").alias("unique_id"), F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size")
    )


def post_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of post ids linked through the same media file or the same title and description."""
    return duplicate_clusters_from(cleaned_posts(spark, root))


def preview_cleaned_posts(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` cleaned posts by unique_id (NULLs last), then object_key, ranked."""
    posts = cleaned_posts(spark, root)
    top = preview_rows(posts, [F.col("unique_id").asc_nulls_last(), F.col("object_key").asc()], n)
    return top.select("rank", *posts.columns)


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Write a columnar table partitioned by ``<by>_key``; a rerun replaces the folder's content.

    Folder names cannot tell an empty text from NULL, so ``by`` itself stays in
    the files and the folders are named by a copy with a leading ``=``, which
    NULL lacks. A filter on that copy prunes folders.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(by)), F.lit("none"))
    df.withColumn(f"{by}_key", key).write.mode("overwrite").partitionBy(f"{by}_key").parquet(path)


def write_cleaned_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Store the cleaned posts partitioned by category and read the table back whole."""
    path = f"{run_folder(spark, 'write_cleaned_partitioned')}/posts"
    write_partitioned(cleaned_posts(spark, root), path, "category")
    back = spark.read.schema(CLEANED_LAKE_SCHEMA).parquet(path)
    return back.select(*[f.name for f in CLEANED_LAKE_SCHEMA.fields])


def source_lake_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Post ids found in only one of the source table and the current lake."""
    src = read_table(spark, root, "pin_source").select("unique_id").where(F.col("unique_id").isNotNull()).distinct()
    lake = cleaned_posts(spark, root).select("unique_id").where(F.col("unique_id").isNotNull()).distinct()
    joined = src.withColumn("in_source", F.lit(True)).join(
        lake.withColumn("in_lake", F.lit(True)), "unique_id", "full_outer"
    )
    out = joined.select(
        "unique_id",
        F.coalesce("in_source", F.lit(False)).alias("in_source"),
        F.coalesce("in_lake", F.lit(False)).alias("in_lake"),
    )
    return out.where(F.col("in_source") != F.col("in_lake"))
