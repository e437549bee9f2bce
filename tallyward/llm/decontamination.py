"""Finding benchmark items inside training documents, with SQL functions only.

A *window* is a run of a document's words as long as some item, or all of a shorter document. It *holds* those of
the item's words that lie in a shingle which both have, and their weighted share of the item decides. A word that
is changed or lost in the middle of an item thus costs that word, and not every shingle around it.

The search is exact, and windows start at every word. None can hold enough of an item without one of the item's
rarer shingles, its *anchors*, so only the text around anchors is scored. That leaves one hash lookup per word
for clean text, and shuffles only what looks like the benchmark.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, explode, expr, lit

from tallyward.functions.expressions import named_columns, named_struct, rows
from tallyward.llm.frames import (
    with_columns_evaluated_once,
    wrap_rows_with_key,
    select_texts,
)
from tallyward.operators.relational import (
    broadcast_if_small,
    first_per_key,
    aggregate_as_scalar,
    window,
)
from tallyward.sources.scratch import materialize

_SIMHASH_BITS = 64
_WORDS_EXPR = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0)"
_TEXT_KEY = "unhex(md5(coalesce(string(text), '')))"
_ITEM_COLUMNS = ["item", "item_id", "size", "width"]
_TEXT_ITEM_KEY = ["text_key", "item"]


@dataclass(frozen=True)
class LeakSearchConfig:
    """A window leaks an item if their common ``shingle_words``-word shingles cover at least ``percent`` of the
    item's words, by weight.

    With a ``radius``, a leak is reported only if the 64-bit SimHash fingerprints of the item and its best window
    differ in at most that many bits. There is none by default, as a window can hold most of an item's words with
    few of its shingles, and then has an unrelated fingerprint. Fingerprints are indexed in ``blocks`` parts.
    Fewer blocks mean a larger index and fewer false candidates.
    """

    shingle_words: int = 5
    percent: int = 80
    radius: int | None = None
    blocks: int = 8

    def __post_init__(self) -> None:
        if self.blocks < 2 or _SIMHASH_BITS % self.blocks:
            raise ValueError(
                f"The number of blocks must be at least 2 and divide {_SIMHASH_BITS}."
            )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """One row per input row: ``doc_id``, ``contaminated``, the leaked ``item_ids``, and the ``leaks``.

    Each leak is an item's best window: ``item_id``, ``first_word`` (from 0; the earliest if windows tie),
    ``n_words`` and ``similarity``, the share of the item that it holds. Words are runs of letters and digits in
    lower case. A shingle weighs the less the more items hold it, and a word as much as its lightest shingle, so
    shared instructions count for little. An item shorter than a shingle must occur word for word. Null and
    wordless texts match nothing, repeated items count once, and an item without an id is still found.
    """
    texts = select_texts(documents)
    keyed = texts.select("doc_id", *named_columns(text_key=_TEXT_KEY))
    return keyed.join(
        broadcast_if_small(_find_leaks_by_text(texts, benchmark, search)),
        "text_key",
        "left",
    ).select(
        "doc_id",
        *named_columns(
            contaminated="leaks IS NOT NULL",
            item_ids="coalesce(leaks.item_id, array())",
            leaks="coalesce(leaks, array())",
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """The whole rows in which :func:`find_leaks` finds nothing."""
    leaking = _find_leaks_by_text(select_texts(documents), benchmark, search).select(
        *named_columns(row_key="text_key")
    )
    clean = wrap_rows_with_key(documents, _TEXT_KEY).join(
        broadcast_if_small(leaking), "row_key", "left_anti"
    )
    return clean.select("document.*")


def join_within_radius(
    probes: DataFrame, indexed: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Pair each ``fingerprint`` of ``probes``, once, with every ``item_fingerprint`` of its ``size`` in the radius.

    Fingerprints within the radius differ in at most ``radius // blocks`` bits of some block, so the index
    lists each block with all those changes (Norouzi et al., "Fast Search in Hamming Space with Multi-Index
    Hashing", 2012). A pair is reported by the first block that finds it.
    """
    if search.radius is None:
        raise ValueError("The search must have a radius.")
    width = _SIMHASH_BITS // search.blocks
    tolerance = search.radius // search.blocks
    flips = [
        sum(1 << bit for bit in bits)
        for n in range(tolerance + 1)
        for bits in combinations(range(width), n)
    ]

    def part(fingerprint: str, block: int) -> str:
        return f"(shiftrightunsigned({fingerprint}, {block * width}) & {(1 << width) - 1}L)"

    def in_blocks(frame: DataFrame, fingerprint: str) -> DataFrame:
        parts = (
            named_struct(block=str(block), bits=part(fingerprint, block))
            for block in range(search.blocks)
        )
        return frame.selectExpr("*", rows(parts))

    changes = explode(
        expr("array({})".format(", ".join(f"bits ^ {flip}L" for flip in flips)))
    )
    index = in_blocks(indexed, "item_fingerprint").withColumn("bits", changes)
    found = in_blocks(probes, "fingerprint").join(
        broadcast_if_small(index), ["size", "block", "bits"]
    )
    difference = "fingerprint ^ item_fingerprint"
    first = " ".join(
        f"WHEN bit_count{part(difference, b)} <= {tolerance} THEN {b}"
        for b in range(search.blocks)
    )
    return found.filter(
        f"bit_count({difference}) <= {search.radius} AND block = CASE {first} END"
    ).drop("block", "bits")


def _find_leaks_by_text(
    texts: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """The ``leaks`` of each distinct text that has any, by ``text_key``."""
    keyed = with_columns_evaluated_once(texts, text_key=_TEXT_KEY)
    item_shingles = materialize(_build_item_shingles(benchmark, search))
    item_words = materialize(_explode_item_words(item_shingles))
    items = broadcast_if_small(_compute_item_weights(item_words, search))
    stretches = _find_candidate_spans(keyed, item_words, items, search)
    scored = _find_best_windows(
        _extract_span_shingles(stretches, keyed), item_words
    ).join(items, "item")
    verified = scored.filter(_meets_overlap_threshold("held", search))
    if search.radius is not None:
        verified = _filter_by_simhash_distance(
            materialize(verified), keyed, item_shingles, search
        )
    best = verified.groupBy("text_key", "item_id").agg(
        *named_columns(
            best=f"min({named_struct(loss='-held / item_weight', start='start', size='size')})"
        )
    )
    leak = named_struct(
        item_id="item_id",
        first_word="best.start",
        n_words="best.size",
        similarity="-best.loss",
    )
    return best.groupBy("text_key").agg(
        *named_columns(leaks=f"sort_array(collect_list({leak}))")
    )


def _shingle_hashes(width: str) -> str:
    """The hashes of all runs of ``width`` of the ``words``, in order."""
    runs = f"transform(sequence(1, size(words) - {width} + 1), place -> xxhash64(slice(words, place, {width})))"
    return f"if(size(words) < {width}, array(), {runs})"


def _array_sum(array: str, value: str) -> str:
    return f"aggregate({array}, 0L, (total, it) -> total + ({value}))"


def _meets_overlap_threshold(weight: str, search: LeakSearchConfig) -> str:
    return f"100 * ({weight}) >= {search.percent:d} * item_weight"


def _simhash() -> str:
    """An aggregate of ``shingle`` and ``weight``: each bit is the weighted majority of the shingles' bits."""
    bits = (
        f"shiftleft(bigint(2 * sum(weight * getbit(shingle, {b})) > sum(weight)), {b})"
        for b in range(_SIMHASH_BITS)
    )
    return "aggregate(array({}), 0L, (bits, bit) -> bits | bit)".format(", ".join(bits))


def _build_item_shingles(benchmark: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """The distinct shingles of each item and the words ``covered``, weighted by inverse frequency among the items.

    Weights are whole thousandths, so that sums do not depend on their order.
    """
    items = with_columns_evaluated_once(
        benchmark.select("item_id", "text"), words=_WORDS_EXPR
    ).filter("size(words) > 0")
    items = items.select("item_id", "words").distinct()
    sized = items.select(
        "*",
        *named_columns(item="md5(to_json(struct(item_id, words)))", size="size(words)"),
        *named_columns(width=f"least(size(words), {search.shingle_words:d})"),
    )
    placed = sized.selectExpr(
        *_ITEM_COLUMNS, f"posexplode({_shingle_hashes('width')}) AS (place, shingle)"
    )
    shingles = placed.groupBy(*_ITEM_COLUMNS, "shingle").agg(
        *named_columns(
            covered="array_distinct(flatten(collect_list(sequence(place, place + width - 1))))"
        )
    )
    holders = shingles.groupBy("shingle").agg(*named_columns(holders="count(*)"))
    weights = holders.withColumn(
        "benchmark", aggregate_as_scalar(items, items="count(*)")
    ).select(
        "shingle",
        *named_columns(weight="bigint(1000 * ln(1 + benchmark.items / holders))"),
    )
    return shingles.join(broadcast_if_small(weights), "shingle")


def _explode_item_words(item_shingles: DataFrame) -> DataFrame:
    """One row per shingle of an item and ``word`` that it covers, with the ``word_weight``."""
    words = item_shingles.selectExpr("* EXCEPT (covered)", "explode(covered) AS word")
    return words.select(
        "*", *named_columns(word_weight=f"min(weight) {window(['item', 'word'])}")
    )


def _compute_item_weights(item_words: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Each item's ``item_weight``, and the ``anchor_weight`` from which a shingle is one of its anchors.

    All lighter shingles together cover only the lighter words, whose total, ``shared``, is too little for a leak.
    """
    words = item_words.select(*_ITEM_COLUMNS, "word", "word_weight").distinct()
    levels = words.groupBy(*_ITEM_COLUMNS, "word_weight").agg(
        *named_columns(level="sum(word_weight)")
    )
    running = levels.select(
        "*",
        *named_columns(
            item_weight=f"sum(level) {window(['item'])}",
            so_far=f"sum(level) {window(['item'], ['word_weight'])}",
        ),
    )
    reached = running.filter(_meets_overlap_threshold("so_far", search)).groupBy(
        *_ITEM_COLUMNS, "item_weight"
    )
    return reached.agg(
        *named_columns(anchor_weight="min(word_weight)", shared="min(so_far - level)")
    )


def _find_candidate_spans(
    keyed: DataFrame, item_words: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Disjoint runs of ``length`` shingles from ``start``, which include every window that may leak the ``item``.

    A text holds at most the item's ``shared`` weight and the ``reach`` of each anchor in it. A run is as long as a
    window, so the windows of an anchor lie within its own run and the two beside it.
    """
    heavy = item_words.join(items.drop("item_id", "size", "width"), "item").filter(
        "weight >= anchor_weight"
    )
    anchors = heavy.groupBy("shingle", "item", "size", "item_weight", "shared").agg(
        *named_columns(reach="sum(if(word_weight >= anchor_weight, word_weight, 0))")
    )
    widths = item_words.agg(collect_set("width")).first()[0]

    by_width = with_columns_evaluated_once(keyed, words=_WORDS_EXPR).withColumn(
        "width", explode(lit(widths).cast("array<int>"))
    )
    placed = by_width.select(
        "text_key",
        "width",
        expr(f"posexplode({_shingle_hashes('width')}) AS (place, shingle)"),
    )
    hits = placed.join(broadcast_if_small(anchors), "shingle").groupBy(
        *_TEXT_ITEM_KEY, "size", "width", "item_weight", "shared"
    )
    at_most = f"shared + {_array_sum('hits', 'it.reach')}"
    likely = hits.agg(*named_columns(hits="collect_set(struct(place, reach))")).filter(
        _meets_overlap_threshold(at_most, search)
    )

    around = "transform(hits, hit -> sequence(greatest(hit.place div length - 1, 0), hit.place div length + 1))"
    runs = likely.select("*", *named_columns(length="size - width + 1")).selectExpr(
        *_TEXT_ITEM_KEY,
        "width",
        "length",
        f"explode(array_distinct(flatten({around}))) AS run",
    )
    return runs.select(
        *_TEXT_ITEM_KEY, "width", "length", *named_columns(start="int(run * length)")
    )


def _extract_span_shingles(stretches: DataFrame, keyed: DataFrame) -> DataFrame:
    """Each ``shingle`` of the stretches, with its ``place`` in the text."""
    wanted = stretches.groupBy("text_key", "width").agg(
        *named_columns(stretches="collect_list(struct(item, start, length))")
    )
    suspects = first_per_key(
        keyed.join(broadcast_if_small(wanted), "text_key"),
        ["text_key", "width"],
        ["width"],
    )
    shingled = with_columns_evaluated_once(
        with_columns_evaluated_once(suspects, words=_WORDS_EXPR),
        shingles=_shingle_hashes("width"),
    )
    cut = named_struct(
        item="s.item", start="s.start", own="slice(shingles, s.start + 1, s.length)"
    )
    pieces = shingled.selectExpr(
        "text_key", f"inline(transform(stretches, s -> {cut}))"
    )
    placed = pieces.selectExpr(
        *_TEXT_ITEM_KEY, "start", "posexplode(own) AS (step, shingle)"
    )
    return placed.select(
        *_TEXT_ITEM_KEY, "shingle", *named_columns(place="start + step")
    )


def _find_best_windows(shingles: DataFrame, item_words: DataFrame) -> DataFrame:
    """Per text and item, the most weight ``held`` by a window, and the earliest ``start`` of such a window.

    As the window slides, a word counts from when a shingle that covers it comes in until the last such shingle
    has left. A running total of those changes scores all windows without listing them.
    """
    words = item_words.select(
        "item", "shingle", "word", "word_weight", *named_columns(span="size - width")
    )
    counted_until = f"lag(place, 1, -1) {window([*_TEXT_ITEM_KEY, 'word'], ['place'])}"
    matches = shingles.join(broadcast_if_small(words), ["item", "shingle"]).select(
        "*", *named_columns(since=f"greatest(place - span, {counted_until} + 1)")
    )
    in_and_out = rows(
        [
            named_struct(start="since", change="word_weight"),
            named_struct(start="place + 1", change="-word_weight"),
        ]
    )
    changes = (
        matches.selectExpr(*_TEXT_ITEM_KEY, in_and_out)
        .groupBy(*_TEXT_ITEM_KEY, "start")
        .agg(*named_columns(change="sum(change)"))
    )
    totals = changes.select(
        *_TEXT_ITEM_KEY,
        "start",
        *named_columns(held=f"sum(change) {window(_TEXT_ITEM_KEY, ['start'])}"),
    )
    return totals.groupBy(*_TEXT_ITEM_KEY).agg(
        *named_columns(start="min_by(start, struct(-held, start))", held="max(held)")
    )


def _filter_by_simhash_distance(
    windows: DataFrame,
    keyed: DataFrame,
    item_shingles: DataFrame,
    search: LeakSearchConfig,
) -> DataFrame:
    """The windows within the radius of their item. A shingle that no item holds weighs as much as the rarest."""
    own = (
        _extract_span_shingles(
            windows.select("*", *named_columns(length="size - width + 1")), keyed
        )
        .drop("place")
        .distinct()
    )
    weights = broadcast_if_small(item_shingles.select("shingle", "weight").distinct())
    weighted = own.join(weights, "shingle", "left").withColumn(
        "weight",
        coalesce(
            "weight", aggregate_as_scalar(item_shingles, rarest="max(weight)")["rarest"]
        ),
    )
    probes = windows.join(
        weighted.groupBy(*_TEXT_ITEM_KEY).agg(*named_columns(fingerprint=_simhash())),
        _TEXT_ITEM_KEY,
    )
    indexed = item_shingles.groupBy("size", *named_columns(near_item="item")).agg(
        *named_columns(item_fingerprint=_simhash())
    )
    return join_within_radius(probes, indexed, search).filter("item = near_item")
