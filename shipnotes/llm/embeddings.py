"""Near-duplicate embeddings by randomised binary codes.

Vectors are rotated at random and reduced to one bit per dimension, with the
correction factor that makes inner products estimated from the bits unbiased.
Vectors meet in cells: each is at home in the cell of the nearest of many random
directions, and visits all those that a vector it links with may well be at home
in. In a cell the estimates
decide, and only pairs whose confidence bound reaches the threshold have their
cosine computed.

Dense groups are kept apart. Vectors within half the threshold's angle of one
centre are all linked, by the triangle inequality, so none of their pairs is
looked at. Only vectors near enough to link with one of them visit the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes.llm.common import table, written
from shipnotes.llm.graph import components

# One direction for so many vectors, up to a number that every worker can hold.
VECTORS_PER_CELL, MOST_CELLS = 256, 4096
# Cells each vector visits at least, its home included.
VISITS = 8
# Standard deviations by which two linked vectors may differ in how much nearer one
# direction is than another. Cells within them are visited, so more where there are more.
REACH = 2.5
# Vectors at home in a place, and visitors, that one task compares.
RESIDENTS, VISITORS = 2048, 8192
# Standard errors of an estimate that the confidence bound allows for.
CONFIDENCE = 5.0
# Slack of cosines and angles, for rounding.
ROUNDING = 1e-6


@dataclass(frozen=True)
class Space:
    """Where vectors of up to ``size`` dimensions meet: cells from 0, dense groups below 0."""

    size: int
    cells: int
    cosine: float
    centres: np.ndarray | None = None
    directions: np.ndarray = field(init=False)
    rotation: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(11)
        directions = rng.standard_normal((self.cells, self.size))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        object.__setattr__(self, "directions", directions)
        object.__setattr__(self, "rotation", np.linalg.qr(rng.standard_normal((self.size, self.size)))[0])

    def places(self, unit: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The home of each vector, and the places it visits."""
        near = unit @ self.directions.T
        k = max(self.cells - VISITS, 0)
        home = near.argmax(axis=1)
        # Linked vectors are at most sqrt(2 - 2 * cosine) apart, two directions usually sqrt(2).
        reach = REACH * np.sqrt((2 - 2 * self.cosine) * 2 / self.size)
        least = np.minimum(near.max(axis=1) - reach, np.partition(near, k, axis=1)[:, k])
        visits = [np.flatnonzero(n >= x) for n, x in zip(near, least)]
        if self.centres is None:
            return home, visits
        angle = np.arccos(self.cosine)
        away = np.arccos(np.clip(unit @ self.centres.T, -1, 1))
        closest = away.argmin(axis=1)
        dense = away.min(axis=1) <= angle / 2 - ROUNDING
        groups = [-1 - np.flatnonzero(a <= 1.5 * angle + ROUNDING) for a in away]
        home = np.where(dense, -1 - closest, home)
        return home, [
            g[g != h] if d else np.append(v, g) for g, h, d, v in zip(groups, home, dense, visits)
        ]


def unit_vectors(vectors: pd.Series, size: int) -> np.ndarray:
    """The vectors in double precision and of length 1, with zeros up to ``size`` dimensions."""
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def close_pairs(a: np.ndarray, b: np.ndarray, space: Space) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and ``b`` (unit vectors) of all pairs with at least the threshold's cosine.

    ``a`` is reduced to the signs of its rotated vectors. A sign vector's product
    with a vector of ``b``, divided by its product with the vector it stands for
    (the correction factor), estimates the cosine without bias. The error is
    that of the part of ``b`` that is orthogonal to ``a``, which a pair at the
    threshold bounds.
    """
    d = space.size
    turned = a @ space.rotation
    codes = np.where(turned >= 0, 1, -1).astype(np.float32) / np.float32(np.sqrt(d))
    factor = np.abs(turned).sum(axis=1) / np.sqrt(d)
    estimate = codes @ (b @ space.rotation).astype(np.float32).T / factor.astype(np.float32)[:, None]
    spread = min(CONFIDENCE / np.sqrt(max(d - 1, 1)), 1.0)
    error = np.sqrt((1 - space.cosine**2) * np.maximum(1 - factor**2, 0)) / factor * spread
    i, j = np.nonzero(estimate >= (space.cosine - error - ROUNDING)[:, None])
    exact = np.einsum("ij,ij->i", a[i], b[j]) >= space.cosine
    return i[exact], j[exact]


def least_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the least one that the links from ``i`` to ``j`` lead to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        now = root.copy()
        np.minimum.at(now, i, low)
        np.minimum.at(now, j, low)
        now = now[now]
        if (now == root).all():
            return root
        root = now


def _compare(rows: pd.DataFrame, space: Space) -> pd.DataFrame:
    """The links between a place's residents and its visitors.

    Returns the number of links of each vector that has any, and the least
    vector these links connect it to. Two at home here meet in both roles, and
    the link is counted for the resident. Two that visit each other's homes meet
    in both; the link is counted in the lower one.
    """
    rows = rows.sort_values("row", ignore_index=True)
    place, home, ids = rows["place"].iloc[0], rows["home"].to_numpy(), rows["row"].to_numpy()
    dims = rows["embedding"].map(len).to_numpy()
    unit = unit_vectors(rows["embedding"], space.size)
    residents, visitors = np.flatnonzero(~rows["visitor"]), np.flatnonzero(rows["visitor"])
    found = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(visitors), RESIDENTS):
        some = visitors[at : at + RESIDENTS]
        i, j = close_pairs(unit[residents], unit[some], space)
        i, j = residents[i], some[j]
        keep = (ids[i] != ids[j]) & (dims[i] == dims[j])
        for k in np.flatnonzero(keep & (home[j] < place)):
            keep[k] = home[j[k]] not in rows["visits"][i[k]]
        found.append(np.stack([i[keep], j[keep]]))
    i, j = np.concatenate(found, axis=1)
    n = np.bincount(i, minlength=len(ids)) + np.bincount(j[home[j] != place], minlength=len(ids))
    least = ids[least_linked(len(ids), i, j)]
    linked = np.union1d(i, j)
    return pd.DataFrame({"row": ids[linked], "n": n[linked], "least": least[linked]})


def _centres(placed: DataFrame, space: Space) -> np.ndarray | None:
    """The centres of dense groups: of cells with over twice the usual number of vectors.

    A centre is the mean of those around the vector that has the most others near
    it, among some of the cell's. It only decides how links are found, not which.
    """
    sizes = placed.groupBy("home").count().filter(F.col("count") > 2 * VECTORS_PER_CELL)
    sizes = {r["home"]: r["count"] for r in sizes.collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, 200 / n)])
    some = placed.filter(F.col("home").isin(list(sizes)))
    some = some.filter(F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < share[F.col("home")] * (1 << 20))

    def centre(rows: pd.DataFrame) -> pd.DataFrame:
        unit = unit_vectors(rows["embedding"], space.size)
        near = unit @ unit.T >= np.cos(np.arccos(space.cosine) / 2)
        mean = unit[near[near.sum(axis=1).argmax()]].mean(axis=0)
        size = sizes[rows["home"].iloc[0]] * near.sum(axis=1).max() / len(rows)
        return pd.DataFrame({"size": [size], "centre": [mean / np.linalg.norm(mean)]})

    found = some.groupBy("home").applyInPandas(centre, "size double, centre array<double>").collect()
    kept: list[np.ndarray] = []
    for r in sorted(found, key=lambda r: -r["size"]):
        c = np.array(r["centre"])
        # A group between two cells has a centre in each.
        if r["size"] > VECTORS_PER_CELL and all(c @ k < space.cosine for k in kept):
            kept.append(c)
    return np.array(kept) if kept else None


def link_embeddings(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vectors`` (``vec_id``, ``embedding``) with the links of each row.

    Adds ``n_links``, the number of other rows with at least this ``cosine``,
    ``component_id``, the least ``vec_id`` that links lead to, and ``kept``,
    whether that is the row's own. Vectors that are null, empty or zero or hold null
    or non-finite numbers have no links, nor have vectors of different length.
    Rows that share an id count as separate vectors; a null id is the least only
    where there is no other. Existing columns with these names are replaced.
    """
    vectors = vectors.drop("n_links", "component_id", "kept", "row")
    stored = written(vectors.withColumn("row", F.monotonically_increasing_id()), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = stored.filter(finite & F.exists("embedding", lambda x: x != 0)).select("row", "embedding")
    about = valid.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("size")).first()
    space = Space(about["size"] or 1, min(max(about["n"] // VECTORS_PER_CELL, 1), MOST_CELLS), cosine)

    def placed(space: Space) -> DataFrame:
        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                home, visits = space.places(unit_vectors(b["embedding"], space.size))
                yield b.assign(home=home, visits=visits)

        return valid.mapInPandas(place, valid.schema.simpleString()[7:-1] + ",home:int,visits:array<int>")

    space = Space(space.size, space.cells, cosine, _centres(placed(space), space))
    rows = written(placed(space), "placed-vectors")

    # A place with many residents or visitors is dealt out to several tasks.
    visits = rows.withColumn("place", F.explode("visits"))
    sizes = visits.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / VISITORS).alias("columns"))
    homes = rows.groupBy(F.col("home").alias("place")).agg(
        F.ceil(F.count(F.lit(1)) / RESIDENTS).alias("lines"),
        F.count(F.lit(1)).alias("residents"),
        F.min("row").alias("first"),
    )
    # One row per place, of which there are at most twice MOST_CELLS.
    sizes = F.broadcast(written(homes.join(sizes, "place", "left").fillna(0, ["columns"]), "places"))

    def dealt(n: str):
        return F.array(F.pmod(F.xxhash64("row"), F.col(n)))

    def every(n: str):
        return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)

    shown = ["row", "embedding", "home", "visits", "place"]
    at_home = rows.withColumn("place", F.col("home")).join(sizes, "place").filter("columns > 0")
    at_home = at_home.select(*shown, F.lit(False).alias("visitor"), dealt("lines").alias("i"), every("columns").alias("j"))
    visiting = visits.join(sizes, "place")
    visiting = visiting.select(*shown, F.lit(True).alias("visitor"), every("lines").alias("i"), dealt("columns").alias("j"))
    meeting = at_home.union(visiting).withColumn("i", F.explode("i")).withColumn("j", F.explode("j"))
    found = meeting.groupBy("place", "i", "j").applyInPandas(
        lambda rows: _compare(rows, space), "row bigint, n bigint, least bigint"
    )
    groups = rows.filter("home < 0").withColumn("place", F.col("home")).join(sizes, "place")
    groups = groups.select("row", (F.col("residents") - 1).alias("n"), F.col("first").alias("least"))
    found = written(found.union(groups), "links")

    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    ends = components(found.select("row", "least")).select(F.col("a").alias("row"), F.col("b").alias("root"))
    named = stored.select("row", "vec_id").join(ends, "row", "left").withColumn("root", F.coalesce("root", "row"))
    named = written(named, "rooted-vectors")
    least = written(named.groupBy("root").agg(F.min("vec_id").alias("component_id")), "components")
    named = named.join(least, "root").select("row", "component_id")
    out = stored.join(counts, "row", "left").join(named, "row").drop("row")
    kept = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return out.withColumns({"n_links": F.coalesce("n_links", F.lit(0)), "kept": kept})


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's near duplicates: how many, the group they form, and which one to keep."""
    found = link_embeddings(table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return found.select("vec_id", "n_links", "component_id", "kept")
