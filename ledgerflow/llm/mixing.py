"""Mix sources to target weights by repeating or leaving out whole documents.

Each source gets a share of all words in proportion to its weight, but at most
``most_copies`` times its own; what that cuts off goes to the others by weight.
The ratio of target to size is the number of copies that each document of the
source should get on average.  Its whole part is certain.  The fraction is
settled by pivotal rounding: documents meet in pairs and one hands words of its
fraction to the other until one of the two is in or out for good, with odds that
keep every document's expected copies.  Words only move between documents, so a
source misses its target by less than one document.  Documents meet in small
blocks; each block leaves at most one open document, and those meet again in the
next round, until every source has one.

Everything is Spark SQL expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import in_fixed_order, materialise

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 32  # documents that meet in one block, on average


def word_count(text: Column) -> Column:
    """Words of a text, that is runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """(source, source_size, units, target) from the (source, size) rows of all documents.

    Sources in order of code points, null last, take the weights in turn.  Those
    whose share exceeds the cap are the ones with the least size per weight, so
    running sums in that order find them all at once.  One row per source, all
    in one task: sources are few compared with documents.
    """
    listed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("units"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    listed = listed.withColumn("weight", F.element_at(cycle, (position % len(weights) + 1).cast("int")))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    onward, total = order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * F.lit(float(most_copies))
    left = F.sum("source_size").over(total) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onward)  # words per weight if this source and all after it stay below their caps
    listed = listed.withColumn("cap", cap).withColumn("level", level)
    listed = listed.withColumn("open", F.col("weight") * F.col("level") <= F.col("cap"))
    shared = F.min(F.when(F.col("open"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(total)["level"]
    target = F.least(F.col("cap"), F.coalesce(F.col("weight") * shared, F.col("cap")))
    return listed.select("source", "source_size", "units", target.alias("target"))


def _chance(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns and the seed only."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _meet(state: Column, new: Column, seed: int) -> Column:
    """One pair: the open document of a block and the next one.

    Either ``gain`` words move to the open document or ``loss`` words away from
    it, the most that keeps both between nothing and their size.
    """
    held = state["open"]
    gain = F.least(held["size"] - held["mass"], new["mass"])
    loss = F.least(held["mass"], new["size"] - new["mass"])
    grows = _chance(seed, held["unit"], new["unit"]) * (gain + loss) < loss
    moved = F.when(grows, gain).otherwise(-loss)
    full = F.when(grows, held["size"] - held["mass"] <= new["mass"]).otherwise(held["mass"] <= new["size"] - new["mass"])

    def settled(unit: Column, taken: Column) -> Column:
        return F.array(F.struct(unit["unit"].alias("unit"), taken.alias("taken")))

    def left(unit: Column, mass: Column) -> Column:
        return F.struct(unit["unit"].alias("unit"), unit["size"].alias("size"), mass.alias("mass"))

    # ``full``: the open document is settled, in if it grew; else the new one is, in if the open one shrank.
    met = F.struct(
        F.when(full, left(new, new["mass"] - moved)).otherwise(left(held, held["mass"] + moved)).alias("open"),
        F.concat(state["done"], F.when(full, settled(held, grows)).otherwise(settled(new, ~grows))).alias("done"),
    )
    return F.when(held.isNull(), F.struct(new.alias("open"), state["done"].alias("done"))).otherwise(met)


def _fold(seed: int, kind: str) -> Callable[[Column, Column], Column]:
    return lambda state, new: _meet(state, new, seed).cast(kind)


def round_fractions(units: DataFrame, most_units: int, seed: int = 0) -> DataFrame:
    """(unit, taken): settle the fractions of (source, units, unit, size, mass) rows.

    ``mass`` is the words of the unit's fraction, between 0 and ``size``;
    ``units`` is how many units the source has, ``most_units`` its maximum.  The
    last open document of a source is taken if at least half of it is left.
    """
    kind = units.schema["unit"].dataType.simpleString()
    state = f"struct<open:struct<unit:{kind},size:bigint,mass:double>,done:array<struct<unit:{kind},taken:boolean>>>"
    start = F.struct(F.lit(None).alias("open"), F.array().alias("done")).cast(state)
    blocks = F.greatest(F.lit(1), F.floor(F.col("units") / BLOCK)).cast("long")
    units = units.select("source", blocks.alias("blocks"), "unit", "size", "mass")
    most, done = max(1, most_units // BLOCK), []
    while True:
        step = seed + len(done)
        block = F.pmod(F.xxhash64(F.lit(step), "unit"), "blocks")
        gathered = units.groupBy("source", "blocks", block.alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("unit", "size", "mass"))).alias("met")
        )
        fold = F.aggregate("met", start, _fold(step, state))
        folded = materialise(gathered.select("source", "blocks", fold.alias("end")), "mixing-round")
        alone = folded.where("blocks = 1")
        done += [folded.select(F.inline("end.done"))]
        done += [alone.select("end.open.unit", (F.col("end.open.mass") * 2 >= F.col("end.open.size")).alias("taken"))]
        if most == 1:
            return reduce(DataFrame.union, done)
        most = max(1, most // BLOCK)
        fewer = F.greatest(F.lit(1), F.floor(F.col("blocks") / BLOCK)).cast("long")
        units = folded.where("blocks > 1").select("source", fewer.alias("blocks"), "end.open.*")


def _key(doc_id: Column, source: Column, size: Column) -> Column:
    """What rows share that are planned together; nulls in it are equal."""
    return F.struct(doc_id.alias("doc_id"), source.alias("source"), size.alias("size"))


def plan_copies(
    documents: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most_copies: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """(doc_id, source, size, source_size, target, rows, copies): how often the
    mix takes each document.

    Rows that agree in doc_id, source and size are planned together: ``rows``
    counts them and ``copies`` is what they get in all.  The plan depends on the
    rows and the seed only, not on their order or partitions.  Documents without
    words take no part in the rounding and get the whole part.
    """
    key = _key(F.col(doc_id), F.col(source), word_count(F.col(text)))
    sizes = documents.select(key.alias("unit")).groupBy("unit").agg(F.count(F.lit(1)).alias("rows"))
    sizes = materialise(sizes, "mixing-sizes")
    words = (F.col("unit.size") * F.col("rows")).alias("size")
    targets = materialise(source_targets(sizes.select("unit.source", words), weights, most_copies), "mixing-targets")
    same = F.col("s.unit.source").eqNullSafe(F.col("t.source"))
    planned = sizes.alias("s").join(targets.alias("t"), same, "left").select("s.*", "source_size", "units", "target")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") * F.col("rows")).otherwise(F.lit(0.0))
    whole = F.floor(wanted + 1e-9)
    mass = F.greatest(F.lit(0.0), wanted - whole) * F.col("unit.size")
    planned = planned.withColumn("whole", whole)
    most = targets.agg(F.max("units")).first()[0] or 1
    open_units = planned.where(mass > 0).select("unit.source", "units", "unit", "unit.size", mass.alias("mass"))
    extra = round_fractions(open_units, most, seed).where("taken").select("unit", F.lit(1).alias("extra"))
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long")
    return planned.join(extra, "unit", "left").select("unit.*", "source_size", "target", "rows", copies.alias("copies"))


def _dealt(row: Column) -> Column:
    """Copies of the ``row``-th of equal rows, as even as they can be."""
    even, rest = F.floor(F.col("copies") / F.col("rows")), F.col("copies") % F.col("rows")
    return (even + F.when(row <= rest, 1).otherwise(0)).cast("long")


def copies_per_row(plan: DataFrame) -> DataFrame:
    """The plan with a line for each document row and the copies of that row."""
    lines = plan.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return lines.withColumn("copies", _dealt(F.col("row")))


def mix(documents: DataFrame, plan: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``documents`` with each row repeated as planned; all columns are kept."""
    names = documents.columns
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("document"),
        _key(F.col(doc_id), F.col(source), word_count(F.col(text))).alias("unit"),
        in_fixed_order(documents).alias("order"),
    )
    # Join and numbering share the key, so that texts move once.
    taken = plan.where("copies > 0").select(_key(F.col("doc_id"), F.col("source"), F.col("size")).alias("unit"), "rows", "copies")
    place = F.row_number().over(Window.partitionBy("unit").orderBy("order"))
    joined = rows.join(taken, "unit").withColumn("copies", _dealt(place)).where("copies > 0")
    return joined.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")
