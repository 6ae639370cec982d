"""Interleave documents of many sources so that every stretch of the order holds the wanted mix.

Each source gets an integer share of a cycle of slots, and its documents come in
blocks of about equal size.  Block i of a source that owns q of the Q slots of a
cycle may start at slot ``floor(i * Q / q)`` and is due by ``ceil((i + 1) * Q / q)``.
In each slot the released block with the earliest deadline goes next.  As the
shares fill the cycle exactly, all deadlines are met, so at any point every source
is less than one block away from its share.

Sources of equal share form a bundle, which is planned as one entry and gives its
turns to its members in rotation.  A bundle's turn always lies in the time of the
member that takes it, so this costs no evenness, and the plan does not grow with the
number of sources.  One cycle is planned once, inside a single expression.  Turn n of
a bundle with q turns a cycle then sits in cycle ``n div q`` at the planned slot of turn
``n mod q``.  No step orders a whole source in one task.  If the shares add up to more than
``LARGEST_CYCLE``, they are cut to two digits and each bundle gets its part of a cycle of that
length, rounded to whole turns and one at least.

When a source runs out, its slots close up and the others go on in their
proportions.  Every document is placed; none is dropped or repeated.

A null source is a source of its own, and null texts count as empty.  Repeated
rows are placed one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillflow.operators.joins import join_small
from rillflow.operators.ordered import position_in_group
from rillflow.session import scratch_path

#: Slots that a cycle has at most, but for bundles so small that they would get none.
LARGEST_CYCLE = 10_000
#: Characters of text in a block.
BLOCK_CHARS = 100_000
#: Characters of text in a part of a source whose documents are counted off in one task.
PART_CHARS = 8_000_000


def _size(text: str = "text"):
    """Characters of a document, one at least so that empty ones take a place too."""
    return F.greatest(F.coalesce(F.length(text), F.lit(0)), F.lit(1)).cast("long")


def tempered_shares(sizes: DataFrame, power: float = 0.5, slots: int = 200) -> DataFrame:
    """Shares (``source``, ``chars``, ``share``) in proportion to each source's size to a power below one, one slot at least.

    This is the usual way to let small sources be seen more often than their size gives.
    """
    weight = F.pow(F.col("chars").cast("double"), F.lit(power))
    total = sizes.agg(F.sum(weight).alias("total"))
    return sizes.join(F.broadcast(total)).select(
        "source", "chars", F.greatest(F.round(slots * weight / F.col("total")), F.lit(1)).cast("int").alias("share"))


def bundle_sources(shares: DataFrame) -> DataFrame:
    """Add to each source its ``member`` number in the bundle of equal ``share``, the bundle's ``members`` and its ``turns`` in a cycle."""
    total = shares.agg(F.sum(F.col("share").cast("long")).alias("total"))
    digits = F.pow(F.lit(10), F.greatest(F.length(F.col("share").cast("string")) - 2, F.lit(0))).cast("int")
    cut = shares.join(F.broadcast(total)).withColumns({
        "share": F.when(F.col("total") > LARGEST_CYCLE, F.col("share") - F.col("share") % digits).otherwise(F.col("share")),
        "order": F.xxhash64("source")})
    part = F.least(F.lit(1.0), LARGEST_CYCLE / F.col("total"))
    bundles = cut.groupBy("share").agg(F.count("*").alias("members"), F.first("total").alias("total")).select(
        "share", "members", F.greatest(F.round(F.col("share") * F.col("members") * part), F.lit(1)).cast("int").alias("turns"))
    return position_in_group(cut, ["share"], "order", 1 << 50, "member").join(bundles, "share").drop("total", "order")


def plan_cycle(bundles: DataFrame) -> DataFrame:
    """The slots of one cycle by earliest deadline first: ``share``, ``turn`` (0 to turns - 1), ``slot``, ``cycle``."""
    checked = bundles.agg(F.sort_array(F.collect_set(F.struct("share", "turns"))).alias("owners")).withColumn(
        "cycle", F.expr("aggregate(owners, 0, (n, o) -> n + o.turns)")).where("cycle > 0")
    planned = checked.withColumn("picked", F.expr("""
        aggregate(
            sequence(0, cycle - 1),
            named_struct('done', transform(owners, o -> 0), 'order', cast(array() as array<struct<owner:int,turn:int>>)),
            (state, slot) -> transform(
                array(array_min(filter(
                    transform(owners, (o, i) -> named_struct(
                        'due', cast(((state.done[i] + 1) * cycle + o.turns - 1) div o.turns as int),
                        'owner', i,
                        'release', cast(state.done[i] * cycle div o.turns as int))),
                    block -> block.release <= slot))),
                next -> named_struct(
                    'done', transform(state.done, (d, i) -> if(i = next.owner, d + 1, d)),
                    'order', array_append(state.order, named_struct('owner', next.owner, 'turn', state.done[next.owner]))))[0],
            state -> state.order)"""))
    slots = planned.select("owners", "cycle", F.posexplode("picked").alias("slot", "pick"))
    owner = F.element_at("owners", F.col("pick.owner") + 1)
    return slots.select(owner["share"].alias("share"), F.col("pick.turn").alias("turn"), "slot", "cycle")


def source_sizes(docs: DataFrame) -> DataFrame:
    """Characters of every source, empty documents counting one."""
    return docs.groupBy("source").agg(F.sum(_size()).alias("chars"))


def _blocks(docs: DataFrame, owners: DataFrame, block_chars: int, part_chars: int) -> DataFrame:
    """Each document as ``row``, with its source's place in the plan, its ``block`` and its ``place``.

    Documents of a source come in hashed order, cut every ``block_chars`` characters.  A source is
    dealt into parts that one task can count off; the sizes of the parts before give each part its start.
    """
    sized = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("of"), "doc_id", _size().alias("size"), F.xxhash64("doc_id").alias("order"))
    dealt = join_small(sized, owners, F.col("of").eqNullSafe(F.col("source"))).withColumn(
        "part", F.pmod("order", F.ceil(F.col("chars") / part_chars)))

    before = Window.partitionBy("owner").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(F.col("of").alias("owner"), F.col("part").alias("piece")).agg(F.sum("size").alias("held")).select(
        "owner", "piece", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("of", "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = dealt.withColumn("end", F.sum("size").over(inside)).join(starts, F.col("of").eqNullSafe(F.col("owner")) & (F.col("part") == F.col("piece")))
    place = F.col("start") + F.col("end") - F.col("size")
    return counted.select("row", "share", "member", "members", "turns", F.floor(place / block_chars).alias("block"), place.alias("place"))


def mix(docs: DataFrame, shares: DataFrame | None = None, block_chars: int = BLOCK_CHARS, part_chars: int = PART_CHARS) -> DataFrame:
    """Add ``block``, ``slot`` and ``place`` to every document; sorting by (slot, place) gives the mixed order.

    ``shares`` holds (``source``, ``share``) with positive integers; sources that it
    lacks get one slot.  Without it, ``tempered_shares`` sets them.  Columns of
    ``docs`` that bear one of the three names are replaced; others may have any name.
    """
    docs = docs.drop("block", "slot", "place")
    sizes = source_sizes(docs)
    if shares is None:
        shares = tempered_shares(sizes)
    else:
        given = shares.select(F.col("source").alias("given"), F.col("share").alias("wanted")).dropDuplicates(["given"])
        shares = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").select(
            "source", "chars", F.greatest(F.coalesce("wanted", F.lit(1)), F.lit(1)).cast("int").alias("share"))
    path = scratch_path(docs.sparkSession, "shares")
    bundle_sources(shares).write.parquet(path)
    owners = docs.sparkSession.read.parquet(path)
    plan = plan_cycle(owners).select(F.col("share").alias("bundle"), "turn", F.col("slot").alias("planned"), "cycle")
    turn = _blocks(docs, owners, block_chars, part_chars).withColumn("n", F.col("block") * F.col("members") + F.col("member"))
    # The plan has one row for each slot of a cycle, whatever the number of sources.
    slotted = turn.join(F.broadcast(plan), (F.col("share") == F.col("bundle")) & (F.pmod("n", "turns") == F.col("turn")))
    return slotted.select("row.*", "block", F.expr("n div turns * cycle + planned").alias("slot"), "place")


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """The documents themselves, sorted into the mixed order; written files keep it."""
    return mix(docs, **options).orderBy("slot", "place", "doc_id").select(docs.columns)
