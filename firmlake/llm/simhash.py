"""SimHash fingerprints and an exact search for close ones, in built-in functions only.

See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007).
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.graph.components import connected_components
from firmlake.llm.columns import let, text_or_empty
from firmlake.llm.frames import Workspace
from firmlake.operators.joins import shuffled_lookup_join

BITS = 64
# Words are few enough that near copies often differ in four to seven bits, and rarely in more.
RADIUS, BLOCKS = 7, 9
TILE_SIZE = 256

_WORD = r"[\p{L}\p{N}\p{M}]+"
_LONG_WORD = 12
_NEIGHBOUR_SALTS = 16


def compute_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The `keys` and the 64-bit `fingerprint` of each text, however long.

    Each distinct word votes on every bit, for or against as its hash says, and a bit is set if the
    votes for it weigh more than those against. So a null text, or one without words, gets 0. The
    weights need no corpus statistics, so fingerprints of different runs can be compared. Rows that
    repeat both keys and text come back once. Other columns are ignored, and no rows give no rows.
    Only one row of sums per text is shuffled.
    """
    # The sums are grouped once per word, and that is far cheaper on plain columns than on a struct.
    aliases = [f"key_{number}" for number in range(len(keys))]
    texts = documents.select(*keys, text_or_empty()).toDF(*aliases, "text")
    terms = texts.withColumn("text_key", F.xxhash64("text")).select(
        *aliases, "text_key", F.inline_outer(_extract_weighted_terms(F.col("text")))
    )
    votes = [f"sum(weight * (2 * (hash >> {bit} & 1) - 1))" for bit in range(BITS)]
    bits = [
        f"IF({vote} > 0, shiftleft(1L, {bit}), 0)" for bit, vote in enumerate(votes)
    ]
    voted = terms.groupBy(*aliases, "text_key").agg(F.expr(" | ".join(bits)))
    return voted.drop("text_key").toDF(*keys, "fingerprint")


def _extract_weighted_terms(text: Column) -> Column:
    """The `hash` and `weight` of each distinct lower-case word.

    The weight grows with the logarithm of the word's count and with its length, since long words
    are rare. Whole numbers keep the sums independent of their order.
    """

    def weigh_runs(words: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(words))
        edges = F.filter(
            places, lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i - 1))
        )

        def term(start: Column, end: Column) -> Column:
            word = F.get(words, start)
            weight = F.floor(4 + 4 * F.ln(end - start)) * F.least(
                F.length(word), F.lit(_LONG_WORD)
            )
            return F.struct(F.xxhash64(word).alias("hash"), weight.alias("weight"))

        # The last edge starts no run; its weight is null and it does not vote.
        return let(
            edges,
            lambda at: F.transform(at, lambda edge, i: term(edge, F.get(at, i + 1))),
        )

    return let(
        F.sort_array(F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)), weigh_runs
    )


def hamming_similarity(first: Column, second: Column) -> Column:
    """The share of bits on which two fingerprints agree: 1 if equal, about 0.5 if unrelated."""
    return 1 - F.bit_count(first.bitwiseXOR(second)) / BITS


def find_similar_pairs(
    prints: DataFrame,
    radius: int = RADIUS,
    blocks: int = BLOCKS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Each pair of different fingerprints within a Hamming `radius`, once; nulls are in none.

    The bits are cut into `blocks`, of which such a pair differs in at most `radius`. There is a
    table for each choice of the other blocks as its leading key, and only fingerprints with the
    same key in a table are compared. More blocks make more tables with smaller buckets. A bucket
    beyond `tile_size` is salted into tiles, so no task gets a crowded one and no pair is lost.

    Returns:
        `source` and `target`, the smaller and the greater fingerprint, and their `distance`.
    """
    distinct = prints.select("fingerprint").dropna().distinct()
    alone = distinct.selectExpr("fingerprint", "fingerprint AS label", "1L AS size")
    return _find_cross_group_pairs(alone, radius, blocks, tile_size).selectExpr(
        "least(fingerprint, resident) AS source",
        "greatest(fingerprint, resident) AS target",
        "bit_count(fingerprint ^ resident) AS distance",
    )


def _find_cross_group_pairs(
    groups: DataFrame, radius: int, blocks: int, tile_size: int
) -> DataFrame:
    """Each close `fingerprint` and `resident` whose `label` and `resident_label` differ, once.

    `groups` has each fingerprint once, with its group's `label` and `size`. One large group in each
    bucket is its host: its members are visited but visit nobody, so they never meet each other.
    """
    masks = _build_table_masks(radius, blocks)
    keys = ", ".join(f"fingerprint & {mask}" for mask in masks)
    entries = groups.selectExpr("*", f"posexplode(array({keys})) AS (tab, key)")
    # One number orders by size and then by label; a struct would make the aggregation sort.
    rank = f"IF(size > {tile_size}, size * {1 << BITS}BD + label, NULL)"
    buckets = entries.groupBy("tab", "key").agg(
        F.expr(f"ceil(count(*) / {tile_size}) AS tiles"),
        F.expr(f"max_by(label, {rank}) AS host"),
        F.expr("min(label) < max(label) AS mixed"),
    )
    tiled = shuffled_lookup_join(
        entries, buckets.filter("mixed"), ["tab", "key"]
    ).selectExpr(
        "*", "pmod(xxhash64(fingerprint), tiles) AS home", "label <=> host AS is_host"
    )
    residents = tiled.selectExpr(
        "tab",
        "key",
        "IF(is_host, home + tiles, home) AS tile",
        "fingerprint AS resident",
        "label AS resident_label",
    )
    visitors = tiled.filter("NOT is_host").selectExpr(
        "*", "explode(sequence(home, IF(host IS NULL, tiles, 2 * tiles) - 1)) AS tile"
    )

    difference = "(fingerprint ^ resident)"
    agreeing = [
        f"WHEN {difference} & {mask} = 0 THEN {tab}" for tab, mask in enumerate(masks)
    ]
    is_new_pair = (
        f"bit_count({difference}) <= {radius} AND (home < tile OR fingerprint < resident)"
        f" AND label != resident_label AND tab = CASE {' '.join(agreeing)} END"
    )
    return shuffled_lookup_join(
        visitors, residents, ["tab", "key", "tile"], condition=is_new_pair
    )


def _find_sorted_neighbour_pairs(distinct: DataFrame, radius: int) -> DataFrame:
    """A few close pairs per fingerprint, which are enough to connect most of a dense group.

    Fingerprints are sorted with each of their bytes in front in turn, and compared with the one
    before. The salt spreads a dense group over many tasks.
    """
    turns = ", ".join(
        f"shiftleft(fingerprint, {bits}) | shiftrightunsigned(fingerprint, {-bits % BITS})"
        for bits in range(0, BITS, 8)
    )
    turned = distinct.selectExpr(
        "fingerprint", f"posexplode(array({turns})) AS (turn, bits)"
    )
    share = (
        f"turn, shiftright(bits, {BITS - 8}), pmod(xxhash64(bits), {_NEIGHBOUR_SALTS})"
    )
    links = turned.selectExpr(
        f"lag(fingerprint) OVER (PARTITION BY {share} ORDER BY bits) AS source",
        "fingerprint AS target",
    )
    return links.filter(f"bit_count(source ^ target) <= {radius}")


def _build_table_masks(radius: int, blocks: int) -> list[str]:
    """The bits that lead each table, as SQL. Masking them equals permuting them to the front."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"expected 0 <= radius < blocks <= {BITS}")
    parts = [
        (1 << BITS * (i + 1) // blocks) - (1 << BITS * i // blocks)
        for i in range(blocks)
    ]
    masks = map(sum, combinations(parts, blocks - radius))
    return [f"({int.from_bytes(mask.to_bytes(8), signed=True)}L)" for mask in masks]


def cluster_fingerprints(
    prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS
) -> DataFrame:
    """Per row `doc_id`, `fingerprint` and `class_id`: the least id that `close_pairs` lead to.

    Equal fingerprints are one class, so all texts without words are too. A row whose fingerprint is
    null is a class of its own. Fingerprints only estimate likeness, so a few near copies lie beyond
    the radius; `jaccard.similarity_classes` finds them all.

    The pairs within a group of near copies are never listed. Sorted neighbours connect such groups
    first, and the block tables then find every link between different groups.
    """
    with Workspace(prints.sparkSession) as work:
        prints = work.store(prints.select("doc_id", "fingerprint"))
        known = prints.filter("fingerprint IS NOT NULL")
        distinct = known.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))

        def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
            roots = connected_components(work.store(links)).withColumnRenamed(
                "node", "label"
            )
            return work.store(
                shuffled_lookup_join(
                    groups.drop("size"), roots, ["label"], "left"
                ).selectExpr(
                    "fingerprint",
                    "least_id",
                    "coalesce(component, label) AS label",
                    "size",
                )
            )

        alone = distinct.withColumn("label", F.col("fingerprint"))
        groups = merged(alone, _find_sorted_neighbour_pairs(distinct, radius))
        pairs = _find_cross_group_pairs(groups, radius, blocks, TILE_SIZE)
        links = pairs.selectExpr(
            "label AS source", "resident_label AS target"
        ).distinct()
        groups = merged(groups, links)
        names = groups.groupBy("label").agg(F.min("least_id").alias("class_id"))
        named = shuffled_lookup_join(groups, names, ["label"])
        classes = shuffled_lookup_join(
            prints, named, ["fingerprint"], "left"
        ).selectExpr(
            "doc_id",
            "fingerprint",
            "IF(fingerprint IS NULL, doc_id, class_id) AS class_id",
        )
        return work.finish(classes)
