"""Jobs over the revision feed (``page_updates``) and the dump it updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.functions import utf16_key
from surfrank.operators import updates as u
from surfrank.operators.extract import extract_titles, titled_pages
from surfrank.operators.graph import build_title_graph
from surfrank.operators.history import page_versions
from surfrank.operators.keptgraph import change_graph, forget_version, keep_graph, live_graph
from surfrank.operators.order import assign_positions, rank_order, top_rows
from surfrank.operators.rank import GroupRun, RankOutcome, iterate_ranks
from surfrank.operators.rankgraph import build_rank_graph
from surfrank.plans.common import dump_graph
from surfrank.plans.ranking_job import rank_dump, run_ranking_job
from surfrank.session import Workspace, path_exists
from surfrank.sources.tables import read_dump_lines, read_page_updates


def latest_revision_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revision that wins for each edited title, with the title's revision count."""
    return u.winning_revisions(read_page_updates(spark, data_dir))


def apply_page_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump after the feed's winning revisions replaced or deleted their titles, written as a new version."""
    out = f"{Workspace(spark, 'page_updates').root}/merged"
    run_feed_merge(spark, read_dump_lines(spark, data_dir), read_page_updates(spark, data_dir), out)
    return spark.read.parquet(f"{out}/pages").select("title", "line", "rev_id", "source")


def page_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every page with the time it was valid, written as a table."""
    out = Workspace(spark, "page_history").root
    return run_history_job(spark, read_dump_lines(spark, data_dir), read_page_updates(spark, data_dir), out)


def run_history_job(spark: SparkSession, dump: DataFrame, feed: DataFrame, out: str) -> DataFrame:
    """Writes ``out/versions`` and, for revisions without a time, ``out/undated``; returns the versions.

    Versions that are still valid lie in a folder of their own, so reading the present pages
    reads none of the past ones.
    """
    versions = page_versions(dump, feed).withColumn("current", F.col("valid_to").isNull())
    versions.write.partitionBy("current").parquet(f"{out}/versions")
    u.undated_revisions(feed).write.parquet(f"{out}/undated")
    return spark.read.schema(versions.schema).parquet(f"{out}/versions").drop("current")


def deleted_titles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose winning revision is a delete, with the number of dump lines it removes."""
    winners = u.winning_revisions(read_page_updates(spark, data_dir)).where(F.col("action") == "delete")
    lines = extract_titles(read_dump_lines(spark, data_dir)).groupBy(F.col("title").alias("page_title")).agg(
        F.count(F.lit(1)).alias("dump_lines_removed")
    )
    return winners.join(lines, "page_title", "left").select(
        "page_title", "rev_id", "event_ts", F.coalesce("dump_lines_removed", F.lit(0)).cast("bigint").alias(
            "dump_lines_removed")
    )


def late_revision_report(spark: SparkSession, data_dir: str, lag_hours: int = 1) -> DataFrame:
    """Revisions that landed more than ``lag_hours`` after they were made, with the lag in seconds."""
    revs = u.revisions(read_page_updates(spark, data_dir)).where(F.col("event_ts").isNotNull())
    lag = F.unix_micros("arrival_ts") - F.unix_micros("event_ts")
    return revs.where(lag > lag_hours * 3_600_000_000).select(
        "rev_id", "page_title", "event_ts", "arrival_ts", F.floor(lag / 1_000_000).cast("bigint").alias("lag_seconds")
    )


def most_edited_titles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k titles with the most revisions and their share of all revisions."""
    keys = read_page_updates(spark, data_dir).select("rev_id", "page_title").distinct()
    counts = keys.groupBy("page_title").agg(F.count(F.lit(1)).alias("revisions"))
    total = keys.count()
    top = top_rows(counts, k, [F.col("revisions").desc(), utf16_key(F.col("page_title")).asc()])
    return top.select("position", "page_title", "revisions",
                      (F.col("revisions") / F.lit(float(total) if total else 1.0)).alias("share"))


def _merged_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = u.apply_updates(read_dump_lines(spark, data_dir), read_page_updates(spark, data_dir))
    return merged.select("shard", "byte_offset", "line")


def rerank_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final ranks and positions of the dump after the feed has been merged into it, written as text too."""
    out = Workspace(spark, "updated_ranking").root
    return run_rerank_job(spark, _merged_dump(spark, data_dir), out).select("title", "rank", "position")


def run_rerank_job(spark: SparkSession, dump: DataFrame, result_dir: str) -> DataFrame:
    """Rank a changed dump and write the result beside earlier ones, as the next ``result_dir/version=N``.

    Returns the ranking. Earlier versions stay as they are.
    """
    root = result_dir.rstrip("/")
    version = 1
    while path_exists(spark, f"{root}/version={version}"):
        version += 1
    return run_ranking_job(spark, dump, f"{root}/version={version}").ranking()


def rank_change_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each title's rank and position moved when the feed was applied."""
    before = rank_dump(spark, read_dump_lines(spark, data_dir)).ranking().select(
        "title", F.col("rank").alias("rank_before"), F.col("position").alias("position_before"))
    after = rank_dump(spark, _merged_dump(spark, data_dir)).ranking().select(
        "title", F.col("rank").alias("rank_after"), F.col("position").alias("position_after"))
    both = before.join(after, "title", "full_outer")
    return both.select(
        "title", "rank_before", "rank_after", "position_before", "position_after",
        (F.col("position_before") - F.col("position_after")).alias("moved"),
    )


def warm_start_rerank_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank the merged dump starting from the previous final ranks of surviving titles.

    New titles start at 1/V. The fixed point is the same as from uniform ranks; the start
    is closer to it, so fewer steps are needed. Returns title, rank, position, steps.
    """
    previous = rank_dump(spark, read_dump_lines(spark, data_dir)).ranks.select("title", "rank")
    result = rank_dump(spark, _merged_dump(spark, data_dir), start_ranks=previous)
    return result.ranking().select("title", "rank", "position", F.lit(result.steps).cast("int").alias("steps"))


def rank_by_edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of a surfer who restarts at edited pages, in proportion to their revisions: title, revisions, rank, position.

    Pages that no path from an edited page reaches have rank 0. Without any edited page there are no rows.
    """
    ws = Workspace(spark, "edit_activity")
    graph = build_rank_graph(ws, titled_pages(read_dump_lines(spark, data_dir)))
    edits = read_page_updates(spark, data_dir).select("rev_id", F.col("page_title").alias("title")).distinct()
    edits = edits.groupBy("title").agg(F.count("*").alias("revisions"))
    pages = graph.vertices.join(edits, "title", "left").select("v", "title", F.coalesce("revisions", F.lit(0)).alias("revisions"))
    pages = ws.materialize(pages, "edited_pages")
    total = pages.agg(F.sum("revisions")).first()[0]
    if not total:
        return spark.createDataFrame([], "title string, revisions long, rank double, position long")
    weight = F.col("revisions") / F.lit(float(total))
    start = graph.start.drop("rank").join(pages, "v").select("g", "v", "out_degree", weight.alias("rank"), weight.alias("weight"))
    outcome = iterate_ranks(ws, graph.edges, start, {0: GroupRun(n_pages=graph.n_vertices)})
    ranked = outcome.ranks.join(pages, "v").select("title", "revisions", "rank")
    return assign_positions(ws, ranked, rank_order()).select("title", "revisions", "rank", "position")


def rank_on_arrival_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a warm start saves as the feed lands week by week: week_start, warm_steps, cold_steps, l1_distance.

    The link graph is kept and changed, not built anew. After each week it is ranked from equal ranks
    and from the previous week's warm ranks, both in the same steps.
    """
    ws = Workspace(spark, "arrival")
    feed = read_page_updates(spark, data_dir)
    changes = ws.materialize(u.weekly_changes(feed), "changes")
    weeks = sorted(row[0] for row in feed.select(u.arrival_week(feed)).distinct().collect())
    pages = titled_pages(read_dump_lines(spark, data_dir))
    graph = keep_graph(ws, pages.select(F.col("title").alias("owner"), "title", "targets"))
    warm = None
    rows = []
    for week in [None, *weeks]:
        if week is not None:
            now = changes.where(F.col("week") == week)
            before, graph = graph, change_graph(graph, now, now.where("title is not null"))
            forget_version(before)
        vertices, edges, n_pages, n_vertices = live_graph(graph, f"live_{graph.version}")
        if not n_vertices:
            rows += [] if week is None else [(week, 0, 0, 0.0)]
            warm = None
            continue
        cold = vertices.select(F.lit("cold").alias("g"), "v", "out_degree", F.lit(1 / n_vertices).alias("rank"))
        start = cold
        if warm is not None:
            prior = cold.drop("g").join(warm.withColumnRenamed("rank", "prior"), "v", "left").withColumn("rank", F.coalesce("prior", "rank"))
            total = prior.agg(F.sum("rank")).first()[0]
            start = cold.unionByName(prior.select(F.lit("warm").alias("g"), "v", "out_degree", (F.col("rank") / total).alias("rank")))
        steps = Workspace(spark, "arrival_steps")
        runs = {g: GroupRun(n_pages=n_pages) for g in (["cold"] if warm is None else ["cold", "warm"])}
        outcome = iterate_ranks(steps, edges, start, runs)
        kept = "cold" if warm is None else "warm"
        if week is not None:
            rows.append((week, outcome.last_step[kept], outcome.last_step["cold"], _distance(outcome)))
        warm = ws.materialize(outcome.ranks.where(F.col("g") == kept).select("v", "rank"), f"warm_{graph.version}")
        steps.close()
    found = spark.createDataFrame(rows, "week long, warm_steps int, cold_steps int, l1_distance double")
    return found.select(F.timestamp_seconds(F.col("week") * u.WEEK + u.FIRST_MONDAY).alias("week_start"), "warm_steps", "cold_steps", "l1_distance")


def _distance(outcome: RankOutcome) -> float:
    """Summed difference between the warm and the cold ranks."""
    if "warm" not in outcome.last_step:
        return 0.0
    sign = F.when(F.col("g") == "warm", 1.0).otherwise(-1.0)
    return outcome.ranks.groupBy("v").agg(F.abs(F.sum(F.col("rank") * sign)).alias("d")).agg(F.sum("d")).first()[0]


def link_changes_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link pairs whose number of edges the feed changes: src, dst, occurrences_before, occurrences_after."""
    pages = Workspace(spark, "link_changes").materialize(titled_pages(_merged_dump(spark, data_dir)), "merged_pages")
    before = dump_graph(spark, data_dir).edges.select("src", "dst", F.col("occurrences").alias("b"), F.lit(0).alias("a"))
    after = build_title_graph(None, pages).edges.select("src", "dst", F.lit(0).alias("b"), F.col("occurrences").alias("a"))
    return before.unionByName(after).groupBy("src", "dst").agg(
        F.sum("b").cast("bigint").alias("occurrences_before"), F.sum("a").cast("bigint").alias("occurrences_after")
    ).where("occurrences_before <> occurrences_after")


def run_feed_merge(spark: SparkSession, dump: DataFrame, feed: DataFrame, out_dir: str, overwrite: bool = False) -> None:
    """Write the merged dump as a new table version, plus the set-aside undated revisions.

    ``out_dir/pages`` holds (shard, byte_offset, title, line, rev_id, source) and
    ``out_dir/undated`` the revisions without event time. Redelivered rows count once.
    """
    root = out_dir.rstrip("/")
    if path_exists(spark, root) and not overwrite:
        raise FileExistsError(f"output exists: {root}")
    mode = "overwrite" if overwrite else "error"
    u.apply_updates(dump, feed).write.mode(mode).parquet(f"{root}/pages")
    u.undated_revisions(feed).write.mode(mode).parquet(f"{root}/undated")
