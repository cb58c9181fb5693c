"""Batch job entry points over files, runnable as ``python -m affinity.jobs``.

Each job reads its inputs with declared schemas, runs the analysis and
writes the site's file formats:

* ``item-averages REVIEWS OUT``            headed CSV asin,rating_avg by asin
* ``brand-averages REVIEWS PRODUCTS OUT``  headed CSV brand,rating_avg by brand
* ``rating-table RATINGS OUT [CURRENT]``    current-rating table, merged into CURRENT
* ``itemsets CASE VISITS SUPPORT OUT``     itemset report (CASE 1: users, 2: items)
* ``similar-items RATINGS OUT``            item_a,item_b,similarity lines
* ``similar-items-cosine RATINGS OUT [TRUTH]``  the same by cosine; with a file of true pairs, prints how many it found, precision and recall
* ``user-based RATINGS HOLDOUT OUT``       user_id,item_id,prediction lines
* ``item-based RATINGS HOLDOUT PAIRS OUT`` the same, partners from a pairs file
* ``als RATINGS HOLDOUT OUT``              the same, by matrix factorisation
* ``recommend RATINGS OUT``                user_id,rank,item_id,score lines, ten new items per user
* ``betweenness RATINGS PREFIX``           (src,dst,score) lines
* ``communities RATINGS PREFIX``           [a,b,c] lines per community

* ``trending SOURCE OUT CHECKPOINT [WORD ...]``  top tags of posts with a WORD, as a stream
* ``live-trending SOURCE OUT CHECKPOINT [WORD ...]``  the same by arrival time, each list once, when it is due
* ``id-summaries SOURCE OUT CHECKPOINT [FORMAT]``  sketches of the users per two seconds, for any longer period
* ``archive SOURCE OUT CHECKPOINT``        every post once, as a stream
* ``post-length SOURCE OUT CHECKPOINT [LATENESS]``  sliding mean post length, as a stream; posts later than, say, "10 minutes" are dropped
* ``distinct-ids SOURCE OUT CHECKPOINT [FORMAT [METHOD]]``  users per window, as a stream

Streams run until they are stopped. Prediction jobs print the RMSE and the five-bucket error histogram.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import cf, graph, itemsets, metrics, relational
from affinity.operators import similarity as sim
from affinity.operators.scale import stored
from affinity.plans.graph import ROOT_BATCH
from affinity.session import build_session, checkpoint_dir
from affinity.sources import files
from affinity.sources.reports import betweenness_lines, write_community_report, write_itemset_report
from affinity.streaming import jobs as streams

# ---------------------------------------------------------------- reviews


def item_averages(spark: SparkSession, reviews_path: str, output: str) -> None:
    """Product score file; fails if ``output`` exists."""
    reviews = files.read_reviews(spark, reviews_path)
    files.write_csv(relational.avg_rating_by_item(reviews), output, mode="errorifexists", one_file_by="asin")


def brand_averages(spark: SparkSession, reviews_path: str, products_path: str, output: str) -> None:
    """Brand score file; overwrites ``output``; brand spaces are kept."""
    result = relational.avg_rating_by_brand(
        files.read_reviews(spark, reviews_path), files.read_products(spark, products_path)
    )
    files.write_csv(result, output, mode="overwrite", one_file_by="brand")


# ---------------------------------------------------------------- ratings


def rating_table(spark: SparkSession, ratings_path: str, output: str, current: str | None = None) -> DataFrame:
    """Build the current-rating table from a rating CSV, or merge the CSV as a
    new batch into the table at ``current``. The result is written to
    ``output``, a new path, so readers never see a partial table; merging the
    same batch again gives the same rows."""
    ratings = files.read_ratings(spark, ratings_path)
    if current is None:
        merged = relational.current_ratings(ratings)
    else:
        merged = relational.merge_rating_batch(spark.read.parquet(current), ratings)
    merged.repartition("user_id", "item_id").sortWithinPartitions("user_id", "item_id").write.parquet(output)
    return spark.read.parquet(output)


# ---------------------------------------------------------------- itemsets


def frequent_itemsets(spark: SparkSession, case: str, visits_path: str, support: int, output: str) -> DataFrame:
    """Itemset report of the visit CSV; case 1 mines item sets per user,
    case 2 user sets per item."""
    by = {"1": "user", "2": "item"}.get(str(case))
    if by is None:
        raise ValueError("case must be 1 or 2")
    rows = itemsets.basket_rows(files.read_interactions(spark, visits_path), by)
    found = itemsets.frequent_itemsets(rows, int(support))
    write_itemset_report(found, output)
    return found


# ---------------------------------------------------------------- similarity


def similar_items(spark: SparkSession, ratings_path: str, output: str, threshold: float = 0.5) -> DataFrame:
    """Min-hash similar items, verified exactly, as sorted headerless lines."""
    mem = sim.memberships(files.read_ratings(spark, ratings_path), "item_id", "user_id")
    cands = sim.band_candidates(sim.minhash_signatures(mem), bands=2, rows=1)
    found = sim.verify_jaccard(mem, cands, threshold).select(
        F.col("a").alias("item_a"), F.col("b").alias("item_b"), "similarity"
    )
    files.write_triples(found, ["item_a", "item_b", "similarity"], output)
    return found


def similar_items_cosine(spark: SparkSession, ratings_path: str, output: str, truth_path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Items similar by cosine, found with random hyperplanes and verified exactly, as
    sorted headerless lines. ``truth_path`` has the pairs that should be found, as
    lines of two items."""
    mem = sim.memberships(files.read_ratings(spark, ratings_path), "item_id", "user_id")
    found = stored(sim.similar_by_hyperplanes(mem, threshold))
    files.write_triples(found.withColumnsRenamed({"a": "item_a", "b": "item_b"}), ["item_a", "item_b", "similarity"], output)
    if truth_path:
        truth = files.read_pairs(spark, truth_path, scored=False).select(F.col("item_a").alias("a"), F.col("item_b").alias("b"))
        score = sim.pair_metrics(found, truth).first()
        print(f"true positives: {score.tp}\nfalse positives: {score.fp}\nfalse negatives: {score.fn}")
        print(f"precision: {score.precision}\nrecall: {score.recall}")
    return found


# ---------------------------------------------------------------- prediction


def _split(spark: SparkSession, ratings_path: str, holdout_path: str):
    ratings = files.read_ratings(spark, ratings_path)
    holdout = files.read_ratings(spark, holdout_path, has_timestamp=False)
    return relational.training_split(ratings, holdout), relational.holdout_targets(holdout)


def _report(predictions: DataFrame, output: str) -> DataFrame:
    """Write the predictions and print their errors; they are computed once."""
    predictions = stored(predictions)
    files.write_triples(predictions, ["user_id", "item_id", "prediction"], output)
    hist = metrics.error_histogram(predictions).orderBy("bucket").collect()
    for r in hist:
        low = f">={r.bucket}" if r.bucket == 4 else f">={r.bucket} and <{r.bucket + 1}"
        print(f"{low}: {r.n}")
    print(f"RMSE: {hist[0].rmse}")
    return predictions


def user_based(spark: SparkSession, ratings_path: str, holdout_path: str, output: str) -> DataFrame:
    train, targets = _split(spark, ratings_path, holdout_path)
    return _report(cf.predict_user_based(train, targets), output)


def item_based(spark: SparkSession, ratings_path: str, holdout_path: str, pairs_path: str, output: str) -> DataFrame:
    train, targets = _split(spark, ratings_path, holdout_path)
    pairs = files.read_pairs(spark, pairs_path).select(F.col("item_a").alias("a"), F.col("item_b").alias("b"))
    return _report(cf.predict_item_based(train, targets, pairs), output)


def als(spark: SparkSession, ratings_path: str, holdout_path: str, output: str) -> DataFrame:
    """ALS keeps its checkpoints in the session's checkpoint folder."""
    checkpoint_dir(spark)
    train, targets = _split(spark, ratings_path, holdout_path)
    return _report(cf.rescale(cf.predict_als(train, targets)), output)


def recommend(spark: SparkSession, ratings_path: str, output: str) -> DataFrame:
    """Ten unrated items for every user, by predicted rating, as headerless lines."""
    checkpoint_dir(spark)
    found = stored(cf.recommend_items(relational.current_ratings(files.read_ratings(spark, ratings_path))))
    files.write_triples(found, ["user_id", "rank", "item_id", "score"], output)
    return found


# ---------------------------------------------------------------- graph


def betweenness(spark: SparkSession, ratings_path: str, prefix: str, min_common: int = 7) -> DataFrame:
    edges = stored(graph.co_rating_graph(files.read_ratings(spark, ratings_path), min_common))
    scores = graph.edge_betweenness(edges, batch=ROOT_BATCH)
    betweenness_lines(scores).write.mode("overwrite").text(f"{prefix}_betweenness")
    return scores


def communities(spark: SparkSession, ratings_path: str, prefix: str, min_common: int = 7, compat: bool = False) -> DataFrame:
    edges = stored(graph.co_rating_graph(files.read_ratings(spark, ratings_path), min_common))
    ranked = graph.removal_order(graph.edge_betweenness(edges, batch=ROOT_BATCH))
    members = graph.communities(edges, compat=compat, ranked=ranked)
    write_community_report(members, f"{prefix}_communities")
    return members


# ---------------------------------------------------------------- streams


def trending(spark: SparkSession, source: str, output: str, checkpoint: str, *keywords: str) -> None:
    streams.top_hashtags_job(spark, source, output, checkpoint, keywords).awaitTermination()


def live_trending(spark: SparkSession, source: str, output: str, checkpoint: str, *keywords: str) -> None:
    streams.complete_top_hashtags_job(spark, source, output, checkpoint, keywords).awaitTermination()


def id_summaries(spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "text") -> None:
    streams.id_summaries_job(spark, source, output, checkpoint, fmt).awaitTermination()


def post_length(spark: SparkSession, source: str, output: str, checkpoint: str, lateness: str | None = None) -> None:
    if lateness:
        streams.sliding_post_length_watermarked_job(spark, source, output, checkpoint, lateness).awaitTermination()
    else:
        streams.sliding_post_length_job(spark, source, output, checkpoint).awaitTermination()


def archive(spark: SparkSession, source: str, output: str, checkpoint: str) -> None:
    streams.post_archive_job(spark, source, output, checkpoint).awaitTermination()


def distinct_ids(spark: SparkSession, source: str, output: str, checkpoint: str, fmt: str = "text", method: str = "hll") -> None:
    streams.distinct_ids_job(spark, source, output, checkpoint, fmt, method).awaitTermination()


JOBS = {
    "trending": trending,
    "live-trending": live_trending,
    "id-summaries": id_summaries,
    "recommend": recommend,
    "archive": archive,
    "post-length": post_length,
    "distinct-ids": distinct_ids,
    "item-averages": item_averages,
    "brand-averages": brand_averages,
    "rating-table": rating_table,
    "itemsets": frequent_itemsets,
    "similar-items": similar_items,
    "similar-items-cosine": similar_items_cosine,
    "user-based": user_based,
    "item-based": item_based,
    "als": als,
    "betweenness": betweenness,
    "communities": communities,
}


def main(argv: list[str] | None = None) -> None:
    args = list(sys.argv[1:] if argv is None else argv)
    if not args or args[0] not in JOBS:
        print(__doc__)
        raise SystemExit(2)
    spark = build_session()
    JOBS[args[0]](spark, *args[1:])


if __name__ == "__main__":
    main()
