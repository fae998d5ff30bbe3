"""Near-duplicate detection by an exact Jaccard join on word shingles (grouped prefix join, Bouros et al., PVLDB 2012).

1. Deduplicate identical texts. Equal-sized shingle sets that differ only in shingles no other text contains share
   a ``twins`` key and collapse into one *member*.
2. Order shingles by ascending frequency, so that any two similar sets share a shingle in their short prefixes.
   Members with the same size and prefix form a *group*, and only groups are indexed.
3. Assign each prefix shingle to a *block* (``home``), keyed by the group with the longest prefix containing it.
   Each group is replicated to its shingles' blocks, so near duplicates are shuffled once or twice rather than once
   per shingle.
4. Within each block, filter the group pairs, expand the candidates to member pairs and verify them. Large blocks
   are split into bounded-size tiles. Each tile returns a spanning forest and link counts, never the pairs.

Aggregates are materialized before being joined back, because Spark only splits skewed keys when joining plain tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillwise.errors import SettingError
from tillwise.llm.columns import sanitize_utf8, text_key
from tillwise.llm.shingles import build_ordered_shingle_sets
from tillwise.llm.tiles import make_tile_join
from tillwise.network.groups import connected_components
from tillwise.scratch import prepare_lookup_table, materialize_with_metrics, spool

# Approximate capacity of one side of a tile.
TILE_MEMBERS = 500
TILE_SHINGLES = 250_000

_ROW_BYTES = 64


def find_similarity_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` of each row. Other columns are ignored.

    Texts are split on ASCII whitespace, with A to Z lowercased. A shingle set holds a text's distinct runs of
    ``width`` words; a shorter text forms a single shingle. Two rows are linked if their Jaccard similarity is at
    least ``percent`` percent. ``component_id`` is the smallest id in the row's connected component.

    Null texts and texts without words have no links. Duplicate rows link to each other like any identical texts.
    Rows with a null id are matched but never supply a component's id. Empty input gives empty output.
    """
    texts = _select_keyed_texts(docs, id_col, text_col)
    rows = spool(_sizes(texts))
    return rows.join(_assign_components(texts, rows, width, percent), "key").select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        when(col("size") > 0, col("component_id"))
        .otherwise(col("id"))
        .alias("component_id"),
        when(col("size") > 0, col("links")).otherwise(0).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``find_similarity_components``, with all its columns.

    Identical rows are reduced to one. Rows without words are never treated as duplicates and are all kept.
    """
    texts = _select_keyed_texts(docs, id_col, text_col)
    linked = _assign_components(texts, _sizes(texts), width, percent).filter(
        "size > 0 AND links > 0"
    )
    keyed_docs = docs.select(struct("*").alias("row"), text_key(text_col).alias("key"))
    keyed_docs = keyed_docs.join(
        prepare_lookup_table(linked.select("key", "copies", "is_first")), "key", "left"
    )
    row_id = col("row")[id_col]
    canonical_row = min_by("row", struct(row_id.isNull(), row_id)).alias("row")
    deduplicated = (
        keyed_docs.filter("is_first AND copies > 1").groupBy("key").agg(canonical_row)
    )
    passthrough = keyed_docs.filter("copies IS NULL OR is_first AND copies = 1")
    return passthrough.select("row.*").union(deduplicated.select("row.*"))


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(id_col, text_key(text_col), sanitize_utf8(text_col)).toDF(
        "id", "key", "text"
    )


def _sizes(texts: DataFrame) -> DataFrame:
    return texts.select("id", "key", octet_length("text").alias("num_bytes"))


def _assign_components(
    texts: DataFrame, rows: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return ``key``, ``copies``, ``size``, ``links``, ``component_id`` and ``is_first`` for each distinct text.

    ``is_first`` marks the canonical text of each component.
    """
    if width < 1 or percent not in range(1, 101):
        raise SettingError(
            f"need a width of 1 or more and a whole percentage up to 100, not {width} and {percent}"
        )
    texts, num_bytes = _deduplicate_texts(texts, rows)
    # Rank texts by their smallest id, so that each component's root supplies the component id.
    rank = struct(isnull("id").alias("is_nameless"), "id", "key")
    shingle_sets = spool(
        build_ordered_shingle_sets(texts, num_bytes, width, percent).withColumns(
            {"twins": _shared_shingles_key(), "rank": rank}
        )
    )
    members = spool(_members(shingle_sets, percent))

    size, overlap = col("size"), col("num_shared")
    linked_within_member = 100 * overlap >= percent * (2 * size - overlap)
    num_links = (
        when(linked_within_member, col("weight")).otherwise(col("copies"))
        - 1
        + coalesce("outside", lit(0))
    )
    root = coalesce("root", when(linked_within_member, col("member")), "rank")
    component_cols = root["id"].alias("component_id"), (
        root["key"] == col("key")
    ).alias("is_first")
    components = shingle_sets.join(
        spool(_compute_connectivity(members, percent)), "twins", "left"
    )
    return spool(
        components.select(
            "key", "copies", "size", num_links.alias("links"), *component_cols
        )
    )


def _deduplicate_texts(texts: DataFrame, rows: DataFrame) -> tuple[DataFrame, int]:
    """Return each distinct ``text`` with its ``key``, ``copies`` and smallest ``id``, plus the estimated total bytes.

    Only duplicated texts are shuffled.
    """
    key_stats = rows.groupBy("key").agg(
        count("*").alias("copies"), F.max("num_bytes").alias("num_bytes")
    )
    key_stats, metrics = materialize_with_metrics(
        key_stats,
        spool,
        num_bytes=coalesce(F.sum(col("num_bytes") + _ROW_BYTES), lit(0)),
    )
    texts = texts.join(
        prepare_lookup_table(key_stats.filter("copies > 1").select("key", "copies")),
        "key",
        "left",
    )
    deduplicated = (
        texts.filter("copies > 1")
        .groupBy("key", "text", "copies")
        .agg(F.min("id").alias("id"))
    )
    return (
        texts.filter("copies IS NULL")
        .withColumn("copies", lit(1))
        .unionByName(deduplicated),
        metrics["num_bytes"],
    )


def _shared_shingles_key() -> Column:
    signature = concat_ws(",", "size", col("shared").cast("array<string>"))
    return when(F.size("shared") > 0, unhex(sha2(signature, 256))).otherwise(col("key"))


def _members(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return one ``member`` per ``twins`` key, with its row count (``weight``), ``group`` and prefix length.

    The prefix length is one more than the number of shingles a similar set can be missing. Shingles that occur in
    only one text have already been removed.
    """
    grouped = shingle_sets.filter(F.size("shared") > 0).groupBy(
        "twins", "size", "shared"
    )
    members = grouped.agg(
        F.min("rank").alias("member"), F.sum("copies").alias("weight")
    )
    prefix_size = (F.size("shared") - ceil(col("size") * percent / 100) + 1).cast("int")
    prefix = F.slice("shared", 1, prefix_size).cast("array<string>")
    group_key = text_key(concat_ws(",", "size", prefix))
    return members.withColumns(
        {"num_shared": F.size("shared"), "prefix_size": prefix_size, "group": group_key}
    )


def _compute_connectivity(members: DataFrame, percent: int) -> DataFrame:
    """Return each member's component ``root`` and its number of linked rows in other members (``outside``).

    Both are null for members without links.
    """
    rank_type = members.schema["member"].dataType.simpleString()
    tiles = _replicate_to_tiles(members).groupBy("home", "low", "high")
    tile_results = spool(
        tiles.applyInArrow(
            make_tile_join(percent),
            f"member {rank_type}, root {rank_type}, links bigint",
        )
    )
    link_counts = tile_results.groupBy("member").agg(F.sum("links").alias("outside"))
    roots = connected_components(
        tile_results.filter("member != root").toDF("src", "dst", "links")
    ).toDF("member", "root")
    linked = link_counts.join(roots, "member")
    return members.select("twins", "member", "weight", "num_shared").join(
        linked, "member", "left"
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Return each ``group`` with its blocks (``stays``) and the partition count (``parts``) of each block.

    Blocks with fewer than two members are dropped. Any two groups with overlapping prefixes share a block.
    """
    load = F.sum(
        greatest(lit(1 / TILE_MEMBERS), col("num_shared") / TILE_SHINGLES)
    ).alias("load")
    prefix = F.slice("shared", 1, col("prefix_size")).alias("prefix")
    groups = members.groupBy("group", "prefix_size", prefix).agg(
        count("*").alias("count"), load
    )
    postings = spool(groups.withColumn("shingle", explode("prefix")).drop("prefix"))
    block_key = xxhash64(F.max(struct("prefix_size", "group"))).alias("home")
    assignments = postings.join(
        spool(postings.groupBy("shingle").agg(block_key)), "shingle"
    )
    assignments = spool(assignments.select("group", "home", "count", "load").distinct())
    block_stats = assignments.groupBy("home").agg(
        F.sum("count").alias("guests"), ceil(F.sum("load")).alias("parts")
    )
    blocks_by_group = assignments.join(
        spool(block_stats.filter("guests > 1")), "home"
    ).groupBy("group")
    return spool(
        blocks_by_group.agg(collect_list(struct("home", "parts")).alias("stays"))
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each block's members and replicate them to every tile that includes their partition.

    A tile is a pair of partitions, ``low`` and ``high``.
    """
    block_members = members.join(_assign_blocks(members), "group").select(
        "*", inline("stays")
    )
    block_members = block_members.withColumns(
        {
            "earlier_homes": F.filter(
                "stays.home", lambda block_key: block_key < col("home")
            ),
            "part": pmod(xxhash64("twins"), col("parts")),
        }
    )
    tiles = block_members.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    return tiles.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    ).drop("stays")
