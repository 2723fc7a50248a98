"""Jobs over the saved state of stopped ranking runs (``state_lines``, ``run_snapshots``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surfrank.operators.order import assign_positions, rank_order
from surfrank.operators.rank import TOLERANCE, iterate_ranks
from surfrank.operators.saved_runs import (
    committed_state,
    manifest,
    resume_points,
    resume_state,
    saved_graphs,
)
from surfrank.session import Workspace, path_exists, small_table
from surfrank.sources.dump_text import folder_value, read_placed_lines
from surfrank.sources.ranking_text import write_ranking
from surfrank.sources.state_text import parse_state_lines, write_state
from surfrank.sources.tables import read_run_snapshots, read_state_lines

# A title, a tab and a decimal rank, then the first link or the line's end.
READABLE_STATE_LINE = r"\A[^\t]*\t[0-9]+(\.[0-9]*)?(E-?[0-9]+)?(\||\z)"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_state_lines(spark, data_dir), read_run_snapshots(spark, data_dir)


def read_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every committed snapshot: run_name, snapshot, title, rank, links."""
    lines, snaps = _inputs(spark, data_dir)
    return committed_state(lines, snaps).select("run_name", "snapshot", "title", "rank", "links")


def write_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed state written as one text folder per run and snapshot: its run_name, snapshot, line."""
    path = f"{Workspace(spark, 'state_text').root}/state"
    write_state(read_state_snapshot(spark, data_dir), path, partition_cols=["run_name", "snapshot"])
    text = spark.read.schema("value string, run_name string, snapshot string").option("lineSep", "\n").text(path)
    return text.select("run_name", "snapshot", F.col("value").alias("line"))


def latest_committed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the snapshot a restart starts from, its size, the cap and whether it is finished."""
    lines, snaps = _inputs(spark, data_dir)
    m = manifest(snaps)
    runs = m.groupBy("run_name").agg(F.max("cap").alias("any_cap"))
    points = resume_points(snaps)
    sizes = lines.groupBy("run_name", "snapshot").agg(F.count(F.lit(1)).alias("n_lines"))  # repeated lines too
    return (
        runs.join(points, "run_name", "left")
        .join(sizes, ["run_name", "snapshot"], "left")
        .select(
            "run_name",
            "snapshot",
            F.col("step").cast("int").alias("step"),
            F.when(F.col("snapshot").isNotNull(), F.coalesce("n_lines", F.lit(0))).cast("bigint").alias("n_lines"),
            F.coalesce("cap", "any_cap").cast("int").alias("cap"),
            (F.col("step") >= F.coalesce("cap", "any_cap")).alias("finished"),
        )
    )


def audit_saved_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage per saved snapshot: unreadable and repeated lines, links to missing pages, total rank."""
    lines, snaps = _inputs(spark, data_dir)
    key = ["run_name", "snapshot"]
    readable = F.coalesce(F.col("line").rlike(READABLE_STATE_LINE), F.lit(False))
    sizes = lines.groupBy(*key).agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(~readable).alias("unreadable_lines"))
    state = parse_state_lines(lines.where(readable))
    titles = state.groupBy(*key, "title").agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("rank"))
    totals = titles.groupBy(*key).agg(F.sum(F.col("n") - 1).alias("repeated_lines"), F.sum("rank").alias("total_rank"))
    targets = state.select(*key, F.explode("links").alias("title")).groupBy(*key, "title").agg(F.count(F.lit(1)).alias("n"))
    missing = targets.join(titles, [*key, "title"], "left_anti").groupBy(*key).agg(F.sum("n").alias("missing_targets"))
    found = manifest(snaps).select(*key, "committed").join(sizes, key, "full_outer")
    counts = ["n_lines", "unreadable_lines", "repeated_lines", "missing_targets"]
    return found.join(totals, key, "left").join(missing, key, "left").select(
        *key, "committed", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("total_rank", F.lit(0.0)).alias("total_rank"))


def discard_uncommitted_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncommitted snapshots: line count and whether they are newer than every committed one."""
    lines, snaps = _inputs(spark, data_dir)
    m = manifest(snaps)
    top = m.where(F.col("committed")).groupBy("run_name").agg(F.max("step").alias("top_step"))
    partial = m.where(~F.col("committed"))
    sizes = lines.join(partial.select("run_name", "snapshot"), ["run_name", "snapshot"],
                       "left_semi").groupBy("run_name", "snapshot").agg(F.count(F.lit(1)).alias("n_lines"))
    return (
        partial.join(sizes, ["run_name", "snapshot"], "left")
        .join(top, "run_name", "left")
        .select(
            "run_name",
            "snapshot",
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
            F.when(F.col("top_step").isNull(), F.lit(True)).otherwise(F.col("step") > F.col("top_step"))
            .alias("newer_than_committed"),
        )
    )


def state_rank_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 distance between each run's last two committed snapshots."""
    lines, snaps = _inputs(spark, data_dir)
    m = manifest(snaps).where(F.col("committed") & F.col("step").isNotNull())
    w = Window.partitionBy("run_name").orderBy(F.col("step").desc())
    last_two = m.withColumn("k", F.row_number().over(w)).where(F.col("k") <= 2)
    pairs = last_two.groupBy("run_name").agg(
        F.max(F.when(F.col("k") == 2, F.col("snapshot"))).alias("from_snapshot"),
        F.max(F.when(F.col("k") == 1, F.col("snapshot"))).alias("to_snapshot"),
    ).where(F.col("from_snapshot").isNotNull())
    state = committed_state(lines, snaps)
    older = state.join(pairs, (state.run_name == pairs.run_name) & (state.snapshot == pairs.from_snapshot)).select(
        state.run_name, "title", F.col("rank").alias("r_old"))
    newer = state.join(pairs, (state.run_name == pairs.run_name) & (state.snapshot == pairs.to_snapshot)).select(
        state.run_name, "title", F.col("rank").alias("r_new"))
    both = older.join(newer, ["run_name", "title"], "full_outer")
    sums = both.groupBy("run_name").agg(
        F.sum(F.abs(F.coalesce("r_new", F.lit(0.0)) - F.coalesce("r_old", F.lit(0.0)))).alias("l1_delta"),
        F.count(F.lit(1)).alias("n_titles"),
    )
    return pairs.join(sums, "run_name").select("run_name", "from_snapshot", "to_snapshot", "l1_delta", "n_titles")


def sort_state_to_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's resume-point ranks in final order, written as ranking text too: run_name, title, rank, position."""
    return run_sort_job(spark, *_inputs(spark, data_dir), f"{Workspace(spark, 'sorted_runs').root}/runs")


def write_ranking_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each run's final ranking, read back from the file they were written to: run_name, position, line."""
    root = f"{Workspace(spark, 'ranking_text').root}/runs"
    run_sort_job(spark, *_inputs(spark, data_dir), root, single_file=True)
    return read_ranking_lines(spark, f"{root}/run_name=*/snapshot=final").select("run_name", "position", "line")


def read_ranking_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of ranking files below ``run_name=<name>`` folders: run_name, file, position, line.

    ``position`` is the line's number, counted through the part files in the order of their names.
    """
    ws = Workspace(spark, "ranking_lines")
    lines = read_placed_lines(spark, path, ws).withColumn("run_name", folder_value(F.col("file"), "run_name"))
    return assign_positions(ws, lines, [F.col("file").asc(), F.col("byte_offset").asc()], ["run_name"], name="numbered")


def rank_state_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update of every run from its resume point, saved as its next committed snapshot."""
    resumed = resume_runs(*_inputs(spark, data_dir), Workspace(spark, "state_step").root, steps=1)
    return resumed.select("run_name", "title", "rank", F.col("last_step").alias("step"), "l1_delta")


def resume_ranking_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run continued from its resume point to convergence or its cap, each step saved."""
    return run_resume_job(spark, *_inputs(spark, data_dir), Workspace(spark, "resumed_runs").root)


def resume_ranking_job_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """What resuming the stopped runs wrote: the lines of each new snapshot and final ranking, parsed."""
    root = Workspace(spark, "resumed_runs").root
    run_resume_job(spark, *_inputs(spark, data_dir), root)
    lines, _ = read_resumed(spark, root)
    is_final = F.col("snapshot") == "final"
    parsed = parse_state_lines(lines.withColumn("text", F.col("line")), "text")
    # each run was ranked once below this root, so its final lines are those of one attempt
    numbers = read_ranking_lines(spark, f"{root}/runs/attempt=*/run_name=*/snapshot=final").select("run_name", "line", "position")
    finals = parsed.where(is_final).join(numbers, ["run_name", "line"])
    steps = parsed.where(~is_final).withColumn("position", F.lit(None).cast("bigint"))
    return steps.unionByName(finals).select(
        "run_name", F.col("snapshot").alias("folder"), "line", "title", "rank",
        F.when(~is_final, F.col("links")).alias("links"), "position")


def rank_saved_graphs_from_scratch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's saved graph ranked again from 1/N, ignoring the saved ranks (up to 30 steps)."""
    ws = Workspace(spark, "saved_runs")
    graphs = saved_graphs(ws, resume_state(*_inputs(spark, data_dir)), uniform_start=True, start_at_zero=True, cap_override=30)
    outcome = iterate_ranks(ws, graphs.edges, graphs.start, graphs.runs)
    per_run = small_table(spark, list(outcome.last_step.items()), "g string, steps int")
    return outcome.ranks.join(graphs.pages, ["g", "v"]).join(F.broadcast(per_run), "g").select(
        F.col("g").alias("run_name"), "title", "rank", "steps")


RESUMED_MANIFEST = ("run_name string, snapshot string, committed boolean, written_at timestamp, max_iter int, "
                    "step int, converged boolean, attempt string")


def read_resumed(spark: SparkSession, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Committed lines (run_name, snapshot, line) and commit marks that resume jobs wrote below ``out_root``.

    Each job start writes into an attempt folder of its own and a mark names its attempt, so
    what a stopped job left half-written is never read. ``snapshot`` is ``iterNN`` or ``final``.
    """
    root = out_root.rstrip("/")
    if not path_exists(spark, f"{root}/manifest"):
        return (spark.createDataFrame([], "run_name string, snapshot string, line string"),
                spark.createDataFrame([], RESUMED_MANIFEST))
    marks = spark.read.schema(RESUMED_MANIFEST).parquet(f"{root}/manifest")
    # a run whose cap was raised later has several final rankings; the last one counts
    newest = marks.groupBy("run_name", "snapshot").agg(F.max(F.struct("step", "attempt")).alias("m")).select(
        "run_name", "snapshot", "m.attempt")
    text = spark.read.schema("value string, attempt string, run_name string, snapshot string").option("lineSep", "\n")
    lines = text.text(f"{root}/runs").join(newest, ["run_name", "snapshot", "attempt"], "left_semi")
    return lines.select("run_name", "snapshot", F.col("value").alias("line")), marks


def resume_runs(state_lines: DataFrame, snapshots: DataFrame, out_root: str, steps: int | None = None) -> DataFrame:
    """Continue every run and save each step: run_name, title, rank, last_step, converged, l1_delta.

    With ``steps`` each run takes exactly that many updates; otherwise it stops once settled or
    at its cap, and a run that had settled before takes none. A step's state is written first,
    then its commit mark.
    """
    spark = state_lines.sparkSession
    root = out_root.rstrip("/")
    own_lines, marks = read_resumed(spark, root)
    # a run's cap is a property of the run: take it from the input manifest only
    caps = {r["run_name"]: r["cap"] for r in manifest(snapshots).groupBy("run_name").agg(F.max("cap").alias("cap")).collect()}
    settled = {r["run_name"] for r in marks.where("converged").select("run_name").distinct().collect()}
    # steps saved here replace input snapshots of the same name, such as one left uncommitted
    own = marks.where("snapshot <> 'final'").select(*snapshots.columns)
    names = own.select("run_name", "snapshot")
    state = resume_state(
        state_lines.join(names, ["run_name", "snapshot"], "left_anti").select("run_name", "snapshot", "line")
        .unionByName(own_lines),
        snapshots.join(names, ["run_name", "snapshot"], "left_anti").select(*snapshots.columns).unionByName(own))
    ws = Workspace(spark, "resume")
    graphs = saved_graphs(ws, state, steps=steps)
    if steps is None:
        for name, run in graphs.runs.items():
            run.cap = run.start_step if name in settled else caps.get(name, run.cap)

    def mark(rows: list[tuple]) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        done = [(name, snapshot, True, now, caps.get(name), step, conv, ws.id) for name, snapshot, step, conv in rows]
        small_table(spark, done, RESUMED_MANIFEST).coalesce(1).write.mode("append").parquet(f"{root}/manifest")

    def save(ranks: DataFrame, reached: dict, converged: dict) -> None:
        numbers = small_table(spark, [(k, f"iter{n:02d}") for k, n in reached.items()], "run_name string, snapshot string")
        rows = ranks.join(graphs.pages, ["g", "v"]).select(F.col("g").alias("run_name"), "title", "rank", "links").join(
            F.broadcast(numbers), "run_name")
        write_state(rows, f"{root}/runs/attempt={ws.id}", partition_cols=["run_name", "snapshot"], mode="append")
        mark([(k, f"iter{n:02d}", n, converged[k]) for k, n in reached.items()])

    outcome = iterate_ranks(ws, graphs.edges, graphs.start, graphs.runs, tol=TOLERANCE if steps is None else -1.0,
                            on_step=save)
    final = outcome.ranks.join(graphs.pages, ["g", "v"]).select(F.col("g").alias("run_name"), "title", "rank")
    if steps is None:
        ranked = {(r["run_name"], r["step"]) for r in marks.where("snapshot = 'final'").select("run_name", "step").collect()}
        due = [k for k, n in outcome.last_step.items() if (k, n) not in ranked]
        if due:
            ordered = assign_positions(ws, final.where(F.col("run_name").isin(due)), rank_order(), ["run_name"],
                                       name="final_order").withColumn("snapshot", F.lit("final"))
            write_ranking(ordered, f"{root}/runs/attempt={ws.id}", mode="append", group_cols=["run_name", "snapshot"])
            mark([(k, "final", outcome.last_step[k], None) for k in due])
    deltas = {t["g"]: t["l1_delta"] for t in outcome.trace}
    info = [(k, n, outcome.converged[k], deltas.get(k)) for k, n in outcome.last_step.items()]
    per_run = small_table(
        spark, [(k, n, conv or (steps is None and k in settled), d) for k, n, conv, d in info],
        "run_name string, last_step int, converged boolean, l1_delta double")
    return final.join(F.broadcast(per_run), "run_name").select(
        "run_name", "title", "rank", "last_step", "converged", "l1_delta")


def run_resume_job(spark: SparkSession, state_lines: DataFrame, snapshots: DataFrame, out_root: str) -> DataFrame:
    """Resume stopped runs, saving every new step and each final ranking below ``out_root``.

    ``out_root/runs/attempt=A/run_name=R/snapshot=iterNN/`` holds state text and
    ``snapshot=final/`` the ordered ``title TAB rank`` file; ``out_root/manifest`` holds the
    commit marks. Started again after a stop, the job continues from its newest committed
    snapshots, repeats no committed step and leaves finished runs alone.
    Returns run_name, title, rank, last_step, converged.
    """
    return resume_runs(state_lines, snapshots, out_root).drop("l1_delta")


def run_discard_job(spark: SparkSession, snapshots: DataFrame, manifest_out: str) -> DataFrame:
    """Write the manifest without its uncommitted rows as a new version; return the removed rows.

    The partial folders themselves are listed for removal by whoever owns them; this job
    never deletes data it did not write.
    """
    m = snapshots.dropDuplicates(["run_name", "snapshot"])
    m.where(F.col("committed")).write.mode("error").parquet(manifest_out)
    return m.where(~F.col("committed"))


def run_sort_job(spark: SparkSession, state_lines: DataFrame, snapshots: DataFrame, out_root: str,
                 single_file: bool = False) -> DataFrame:
    """Write ``out_root/run_name=R/snapshot=final/`` with each run's resume-point ranks as ordered ranking text.

    Part files follow each other by name; with ``single_file`` one task writes a whole run.
    Returns run_name, title, rank, position.
    """
    state = resume_state(state_lines, snapshots).select("run_name", "title", "rank")
    ws = Workspace(spark, "sort_job")
    ordered = assign_positions(ws, state, rank_order(), ["run_name"], name="run_order")
    write_ranking(ordered.withColumn("snapshot", F.lit("final")), out_root, single_file=single_file, group_cols=["run_name", "snapshot"])
    return ordered.select("run_name", "title", "rank", "position")
