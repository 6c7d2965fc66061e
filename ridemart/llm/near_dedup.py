"""Near-duplicate detection with bottom-k MinHash sketches.

An inverted index of sketch values generates candidates, the union-sketch estimate filters them,
and exact Jaccard similarity on the full shingle sets verifies them. Matches form connected
components. Posting lists are never capped, dropped or exploded into rows of pairs:

- documents with identical shingle sets share one representative;
- prefix filtering indexes a document under only its rarest sketch values, enough to find every
  document whose estimate can pass, so a very common phrase does not create a long posting list;
- posting lists with similar members form a cluster (``family``), which receives each text once;
- each cluster is partitioned into tiles of bounded size, and a task returns only the spanning edges
  between similar documents in its tile. The cluster's most typical member is replicated to every
  tile, so a near-duplicate group of any size takes about one comparison per member;
- only members still outside their cluster's largest component are compared against its other tiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.graph.components import connected_components
from ridemart.llm.bottom_k import SimilarityConfig
from ridemart.llm.corpus import (
    deduplicate_by_id,
    materialize_udf_output,
    keep_ids,
    select_texts,
    exclude_ids,
)
from ridemart.llm.tile_links import EDGE_SCHEMA, find_spanning_edges
from ridemart.storage import materialize

# A pair must share this many posting lists. One rare value often matches by chance; several do not.
_MIN_PREFIX_MATCHES = 3

# A tile holds about this many documents, or fewer where they would exceed this many shingles.
_TILE_MEMBERS = 512
_TILE_SHINGLES = 500_000


def find_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components by text similarity.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its component) and ``kept`` (whether it has that id). Null, empty or blank text has no shingles
    and never matches. Rows with a null id are dropped, duplicate ids resolve to the greatest text,
    other columns are ignored, and empty input returns no rows.
    """
    corpus = select_texts(docs)
    sketches = materialize_udf_output(resemblance.sketches(corpus))
    identical_sets = _find_identical_sets(sketches)
    postings = _build_postings(exclude_ids(sketches, identical_sets), resemblance)
    members = _collect_cluster_members(_prune_postings(postings, resemblance))

    roots = connected_components(
        _links(_assign_primary_tiles(members), corpus, resemblance)
    )
    cross_tile_edges = _links(
        _assign_cross_tiles(_with_component(members, roots)), corpus, resemblance
    )
    roots = connected_components(cross_tile_edges.union(roots).union(identical_sets))

    labelled = _with_component(sketches.select("doc_id", "n_shingles"), roots)
    return labelled.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, with all columns unchanged."""
    return exclude_ids(
        deduplicate_by_id(docs),
        find_near_duplicates(docs, resemblance).filter("NOT kept"),
    )


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map duplicates to the smallest ``doc_id`` (``original``) with the same non-empty shingle set."""
    digests = sketches.filter("n_shingles > 0").select("doc_id", "set_digest")
    groups = digests.groupBy("set_digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("holders")
    )
    dup_groups = materialize(groups.filter("holders > 1"))
    duplicates = digests.join(dup_groups, "set_digest").filter("doc_id != original")
    return materialize(duplicates.select("doc_id", "original"))


def _build_postings(sketches: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Build a prefix-filtered inverted index with one row per ``value`` and ``member``.

    All sketches use the same value order, rarest first. If two sketches share ``min_overlap``
    values, the first ``min_matches`` of those precede their last ``min_overlap - min_matches``
    positions, so that suffix is not indexed. Values unique to one sketch are skipped too.
    ``earlier`` holds the preceding prefix values, and ``oddity`` is a rarity score that is low when
    many other documents share the member's values.
    """
    sizes = sketches.select("doc_id", "n_shingles")
    doc_values = sketches.select("doc_id", F.explode("sketch").alias("value"))
    shared_values = materialize(doc_values.groupBy("value").count().filter("count > 1"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "value")))["value"]
    # Each task sees few values per document, so partial aggregation would only add to the shuffle.
    per_document = (
        doc_values.join(shared_values, "value").repartition("doc_id").groupBy("doc_id")
    )
    ordered = per_document.agg(
        rarest_first.alias("values"), F.expr("sum(1 / count) AS oddity")
    )

    min_overlap = resemblance.min_overlap(F.col("n_shingles"))
    min_matches = F.least(min_overlap, F.lit(_MIN_PREFIX_MATCHES))
    prefix_length = (F.size("values") - min_overlap + min_matches).cast("int")
    n_unshared = F.least("n_shingles", F.lit(resemblance.sketch_size)) - F.size(
        "values"
    )
    prefixes = materialize(
        ordered.join(sizes, "doc_id")
        .filter(prefix_length >= min_matches)
        .select(
            "doc_id",
            "n_shingles",
            min_matches.alias("meetings"),
            (F.col("oddity") + n_unshared).cast("float").alias("oddity"),
            F.slice("values", 1, prefix_length).alias("values"),
        )
    )
    return prefixes.select("*", F.posexplode("values").alias("index", "value")).select(
        "value",
        F.struct("oddity", "doc_id").alias("member"),
        "n_shingles",
        "meetings",
        F.slice("values", 1, F.col("index")).alias("earlier"),
    )


def _prune_postings(postings: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Drop postings that cannot produce a match.

    A posting is kept if another in its list has a similar size and shares enough preceding values.
    Posting lists longer than a tile skip this self-join and are kept in full.
    """
    frequent_values = materialize(
        postings.groupBy("value").count().filter(F.col("count") > _TILE_MEMBERS)
    )
    short_postings = postings.join(frequent_values, "value", "left_anti")
    size_cols = "x.n_shingles", "y.n_shingles"
    is_candidate_pair = (
        F.expr("x.value = y.value AND x.member != y.member")
        & resemblance.reaches_threshold(F.least(*size_cols), F.greatest(*size_cols))
        & F.expr(
            "size(array_intersect(x.earlier, y.earlier)) + 1 >= least(x.meetings, y.meetings)"
        )
    )
    matched = short_postings.alias("x").join(
        short_postings.alias("y"), is_candidate_pair, "left_semi"
    )
    long_postings = postings.join(frequent_values, "value", "left_semi")
    candidates = matched.withColumn("is_long", F.lit(False)).union(
        long_postings.withColumn("is_long", F.lit(True))
    )
    return materialize(candidates.select("value", "is_long", "member.*", "n_shingles"))


def _cluster_posting_lists(postings: DataFrame) -> DataFrame:
    """Assign the posting list of each ``value`` to a cluster (``family``).

    A list's centre is its most typical member (lowest ``oddity``). Each list joins the cluster of
    the most typical centre associated with any of its members. Any assignment that keeps lists
    intact yields the same edges; this one replicates few texts and avoids unbounded chaining. A
    short list joins a cluster of long lists only if it adds no new member, since that member would
    have to be compared against every tile.
    """
    centre = F.min(F.struct("oddity", "doc_id", "is_long")).alias("centre")
    with_centres = postings.join(
        materialize(postings.groupBy("value").agg(centre)), "value"
    )
    best_centres = with_centres.groupBy("doc_id").agg(
        F.expr("min(centre) FILTER (WHERE is_long) AS of_long"),
        F.expr("min(centre) FILTER (WHERE NOT is_long) AS of_short"),
    )
    use_long_centre = (
        "is_long OR (count(of_long) = count(*) AND min(of_long) = max(of_long))"
    )
    cluster_id = F.expr(
        f"xxhash64(if({use_long_centre}, min(of_long), min(of_short))) AS family"
    )
    posting_lists = postings.join(materialize(best_centres), "doc_id").groupBy(
        "value", "is_long"
    )
    return materialize(posting_lists.agg(cluster_id).drop("is_long"))


def _collect_cluster_members(postings: DataFrame) -> DataFrame:
    """Return one row per cluster (``family``) and document, with its ``values`` in that cluster."""
    return materialize(
        postings.join(_cluster_posting_lists(postings), "value")
        .repartition("doc_id")
        .groupBy("family", "doc_id", "n_shingles", "oddity")
        .agg(F.collect_list("value").alias("values"))
    )


def _assign_primary_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each cluster into tiles, replicating its most typical member to all of them."""
    clusters = members.groupBy("family").agg(
        _tile_count(F.count("*"), F.sum("n_shingles")).alias("tiles"),
        F.min(F.struct("oddity", "doc_id"))["doc_id"].alias("typical"),
    )
    return members.join(materialize(clusters), "family").selectExpr(
        "*",
        "doc_id AS component_id",
        "true AS seeks",
        "if(doc_id = typical, sequence(0, tiles - 1), array(pmod(hash(doc_id), tiles))) AS places",
    )


def _assign_cross_tiles(members: DataFrame) -> DataFrame:
    """Pair every tile of a multi-tile cluster with every probe partition.

    Probe partitions (``parties``) hold the members outside the cluster's largest component.
    """
    components = members.groupBy("family", "component_id").agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("shingles")
    )
    largest = F.max(F.struct("members", "shingles", "component_id"))
    probe_sizes = (
        F.sum(size_col) - largest[size_col] for size_col in ("members", "shingles")
    )
    clusters = components.groupBy("family").agg(
        _tile_count(F.sum("members"), F.sum("shingles")).alias("tiles"),
        _tile_count(*probe_sizes).alias("parties"),
        largest["component_id"].alias("largest"),
    )
    unresolved = members.join(
        materialize(clusters.filter("tiles > 1 AND parties > 0")), "family"
    )

    primary_tile = "pmod(hash(doc_id), tiles)"
    probe_partition = "pmod(hash(doc_id), parties)"
    build_side = unresolved.selectExpr(
        "*",
        "false AS seeks",
        f"sequence({primary_tile}, tiles * parties - 1, tiles) AS places",
    )
    probe_side = unresolved.filter("component_id != largest").selectExpr(
        "*",
        "true AS seeks",
        f"sequence({probe_partition} * tiles, ({probe_partition} + 1) * tiles - 1) AS places",
    )
    return build_side.union(probe_side)


def _tile_count(n_members: Column, n_shingles: Column) -> Column:
    return F.ceil(F.greatest(n_members / _TILE_MEMBERS, n_shingles / _TILE_SHINGLES))


def _links(
    placed: DataFrame, corpus: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Shuffle each member's text to its tiles (``places``) and find spanning edges per tile."""
    placed = materialize(placed)
    rows = placed.join(keep_ids(corpus, placed), "doc_id").select(
        "family",
        F.explode("places").alias("tile"),
        "component_id",
        "seeks",
        "values",
        F.col("text").cast("binary"),
    )
    tiles = rows.groupBy("family", "tile")
    return tiles.applyInArrow(
        lambda tile: find_spanning_edges(tile, resemblance), EDGE_SCHEMA
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))
