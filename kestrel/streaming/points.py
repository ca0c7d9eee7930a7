"""Point streams: parsing with quarantine, and decayed mini-batch k-means.

Point files ``points/b<batch>-p<shard>.txt`` land in the stream; all shards of
one batch number describe the same moment.  The k-means state is a small
table of k centres with weights.  Batch numbers are applied in ascending
order; batch N starts from the snapshot stored for the latest earlier batch
and overwrites its own snapshot, so replaying a batch never applies it twice.

Update rule with decay ``a = 0.5 ** (1 / half_life)``: a centre with weight n
and centre c that receives m points summing to s becomes
``n' = n·a + m`` and ``c' = (c·n·a + s) / n'``; a centre with no point keeps c
and decays to ``n·a``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.vectors import squared_distance
from kestrel.session import job_dir, path_exists
from kestrel.sources.lines import point_rows
from kestrel.streaming.runner import read_batches, run_available, write_batch
from kestrel.tables import read_table_stream, table_path

CENTRES_SCHEMA = "batch int, cluster int, centre array<double>, weight double"
SNAPSHOT_ROWS = 3000


def _point_stream(spark: SparkSession, root: str) -> DataFrame:
    return point_rows(read_table_stream(spark, root, "file_lines"))


def parse_points(spark: SparkSession, root: str) -> str:
    """Stream the point files into ``points/`` and ``quarantine/``; returns the folder."""
    out = job_dir(spark, "point_parse", table_path(root, "file_lines"), stamp_inputs=False)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(F.col("reason").isNull()).select("path", "line_no", "batch", "features"),
                    f"{out}/points", batch_id)
        write_batch(batch.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason"),
                    f"{out}/quarantine", batch_id)
        batch.unpersist()

    run_available(_point_stream(spark, root), process, f"{out}/checkpoint")
    return out


def point_stream_parse(spark: SparkSession, root: str) -> DataFrame:
    out = parse_points(spark, root)
    return read_batches(spark, f"{out}/points").drop("batch_id")


def initial_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """A seeded random point, then repeatedly the point farthest from the chosen ones."""
    h = F.xxhash64(F.lit(seed), "path", "line_no")
    first = points.orderBy(h).select("features").first()
    if first is None:
        return []
    chosen = [list(first["features"])]
    while len(chosen) < k:
        distances = [squared_distance("features", _literal(c)) for c in chosen]
        nearest = F.least(*distances) if len(distances) > 1 else distances[0]
        row = points.select("features", nearest.alias("_d"), h.alias("_h")) \
            .orderBy(F.col("_d").desc(), "_h").first()
        chosen.append(list(row["features"]))
    return chosen


def _literal(vector: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in vector])


def nearest_of(centres: list[list[float]], features: str = "features") -> Column:
    """Index of the nearest of a few literal centres (ties to the lower index)."""
    candidates = [F.struct(squared_distance(features, _literal(c)).alias("d"), F.lit(i).alias("i"))
                  for i, c in enumerate(centres)]
    return F.least(*candidates)["i"] if len(candidates) > 1 else F.lit(0)


def update_centres(points: DataFrame, state: list[tuple[int, list[float], float]],
                   decay: float) -> list[tuple[int, list[float], float]]:
    """One decayed mini-batch step (one aggregation); returns the new
    (cluster, centre, weight) rows."""
    dim = len(state[0][1])
    centres = [c for _, c, _ in state]
    sums = (points.select(nearest_of(centres).alias("_i"), "features").groupBy("_i").agg(
        F.count(F.lit(1)).alias("m"),
        F.array(*[F.sum(F.col("features")[i]) for i in range(dim)]).alias("s")))
    got = {r["_i"]: (r["m"], list(r["s"])) for r in sums.collect()}
    new_state = []
    for pos, (cluster, centre, weight) in enumerate(state):
        kept = weight * decay
        if pos in got:
            m, s = got[pos]
            total = kept + m
            centre = [(c * kept + x) / total for c, x in zip(centre, s)]
            weight = total
        else:
            weight = kept
        new_state.append((cluster, centre, weight))
    return new_state


def streaming_kmeans_job(spark: SparkSession, root: str, k: int = 3, half_life: float = 10.0,
                         seed: int = 11) -> str:
    """Run the k-means stream over the landed point files; returns its folder.

    Points are stored by batch number, so each update reads only its own.  The k
    centres are carried on the driver from one batch number to the next (they are
    k x d numbers); each costs one aggregation.  Their snapshots are written many at a
    time.  The micro-batch's points then meet the snapshots of their batches in one join.
    """
    out = job_dir(spark, "streaming_kmeans", table_path(root, "file_lines"), k, half_life, seed,
                  stamp_inputs=False)
    decay = 0.5 ** (1.0 / half_life)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("reason").isNull()).select("path", "line_no", "batch", "features")
        write_batch(new.repartition("batch"), f"{out}/points", batch_id, "batch")
        points = read_batches(spark, f"{out}/points", before=batch_id + 1)
        first = points and points.where(F.col("batch_id") == batch_id).agg(F.min("batch")).first()[0]
        if first is None:
            return
        # Shards of a batch may land apart: begin again at the earliest batch that received points.
        points = points.where(F.col("batch") >= F.lit(first)).drop("batch_id")
        before, state = _state_before(spark, f"{out}/centres", first)
        snapshots = []
        numbers = sorted(row["batch"] for row in points.select("batch").distinct().collect())
        for number in numbers:
            own = points.where(F.col("batch") == number)
            if state is None:
                state = [(i, c, 0.0) for i, c in enumerate(initial_centres(own, k, seed))]
            state = update_centres(own, state, decay ** (number - before if before is not None else 1))
            before = number
            snapshots += [(number, *centre) for centre in state]
            if number == numbers[-1] or len(snapshots) >= SNAPSHOT_ROWS:
                (spark.createDataFrame(snapshots, CENTRES_SCHEMA).coalesce(1).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out}/centres"))
                snapshots = []
        centres = _stored_centres(spark, f"{out}/centres").where(F.col("batch") >= F.lit(first)).groupBy("batch").agg(
            F.collect_list(F.struct("cluster", "centre")).alias("centres"))
        nearest = F.array_min(F.transform("centres", lambda c: F.struct(
            squared_distance("features", c["centre"]).alias("d"), c["cluster"].alias("cluster"))))["cluster"]
        (points.join(centres, "batch").select("path", "line_no", "batch", nearest.alias("cluster"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out}/assignments"))

    run_available(_point_stream(spark, root), process, f"{out}/checkpoint")
    return out


def _state_before(spark: SparkSession, folder: str, number: int) -> tuple[int | None, list | None]:
    """Number and stored centres of the latest batch before ``number``, if any."""
    stored = _stored_centres(spark, folder)
    if stored is None:
        return None, None
    prev = stored.where(F.col("batch") < number)
    last = prev.agg(F.max("batch")).first()[0]
    if last is None:
        return None, None
    return last, [(r["cluster"], list(r["centre"]), r["weight"])
                  for r in prev.where(F.col("batch") == last).orderBy("cluster").collect()]


def _stored_centres(spark: SparkSession, folder: str) -> DataFrame | None:
    if not path_exists(spark, folder):
        return None
    return spark.read.schema(CENTRES_SCHEMA).option("basePath", folder).parquet(folder)


def _read_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("basePath", folder).parquet(folder)


def streaming_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Centres and weights after every batch."""
    out = streaming_kmeans_job(spark, root)
    return _read_by_batch(spark, f"{out}/centres").select(
        F.col("batch").cast("int"), F.col("cluster").cast("int"), "centre", "weight")


def stream_cluster_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Each point's nearest centre after its own batch's update."""
    out = streaming_kmeans_job(spark, root)
    return _read_by_batch(spark, f"{out}/assignments").select(
        "path", "line_no", F.col("batch").cast("int"), F.col("cluster").cast("int"))
