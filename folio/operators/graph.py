"""Co-author graph, vertex numbering and paper-similarity graphs.

Co-author pairs follow list order: ``(a[i], a[j])`` for every i < j, so (A, B)
and (B, A) are different edges and a name repeated in one list makes a self
loop.  Similarity is Jaccard over sets of distinct words; every exact form
is an inverted index (papers meeting on a shared word) built with the
skew-safe pair enumeration of ``folio.operators.pairs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.pairs import DEFAULT_BLOCK_SIZE, by_paper, in_tiles, pairs_sharing_key, spread
from folio.operators.questions import CORPUS_VIEWS_SQL
from folio.operators.ranking import dense_index, sequential_index
from folio.operators.skew import attach
from folio.session import checkpoint_dir, stored

#: 64-bit words in the parity sketch of a word set.
SKETCH_WORDS = 4
#: Words with more than one of so many places in all word sets are ordered by how common they are.
COMMON_SHARE = 10_000

# --------------------------------------------------------------------------
# co-author graph


def coauthor_pairs(authors: DataFrame, max_pairs_per_row: int = 250_000) -> DataFrame:
    """``(paper_id, src, dst)``: every pair of list positions i < j.

    A list of n names makes n(n-1)/2 pairs, so a 2,500-name collaboration
    list alone makes three million.  Each list is first cut into ranges of
    head positions holding at most ``max_pairs_per_row`` pairs, the ranges
    are spread over all shuffle partitions, and only then is every head
    position exploded with the tail of the list after it.  No task builds
    more than one range's pairs at a time, and no row holds them all.
    """
    n = F.size("authors")
    per = F.greatest(F.lit(1), F.floor(F.lit(max_pairs_per_row) / F.greatest(n - 1, F.lit(1)))).cast("int")
    starts = F.when(n >= 2, F.sequence(F.lit(0), n - 2, per)).otherwise(F.array().cast("array<int>"))
    ranges = authors.select("paper_id", "authors", per.alias("_per"), F.explode(starts).alias("_start"))
    ranges = spread(ranges)
    last = F.least(F.col("_start") + F.col("_per") - 1, F.size("authors") - 2)
    heads = ranges.select("paper_id", "authors", F.explode(F.sequence("_start", last)).alias("_pos"))
    tail = F.slice("authors", F.col("_pos") + 2, F.size("authors"))
    return heads.select(
        "paper_id", F.get("authors", F.col("_pos")).alias("src"), F.explode(tail).alias("dst")
    )


def coauthor_edges(authors: DataFrame, undirected: bool = False) -> DataFrame:
    """``(src, dst, weight)``: how often each ordered name pair occurs.

    With ``undirected=True`` each pair is first mapped to (smaller, larger)
    name in code-point order, which is the order of a sorted list.  The lists
    are shuffled and not their pairs: a pair is built where it is counted.
    """
    names = F.sort_array("authors") if undirected else F.col("authors")
    places = F.transform(names, lambda name, pos: F.struct(pos.alias("pos"), name.alias("name")))
    lists = authors.where(F.size("authors") >= 2).select(places.alias("heads"), places.alias("tails"))
    n = F.size("heads").cast("long")
    ordered = F.get("heads", F.lit(0))["pos"] < F.element_at("tails", -1)["pos"]
    tiles = in_tiles(lists, "heads", "tails", n * (n - 1) / 2, ordered)
    pairs = tiles.select("tile", F.explode("heads").alias("a"), "tails").select("tile", "a", F.explode("tails").alias("b")).where("a.pos < b.pos")
    edges = pairs.groupBy("tile", F.col("a.name").alias("src"), F.col("b.name").alias("dst")).agg(F.count("*").alias("weight"))
    return edges.select("src", "dst", "weight")


def ranked_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst, weight, rank)``: position from 1 by weight descending, then
    src and dst ascending; a distributed range sort, not a one-task window."""
    order = [F.desc("weight"), F.asc("src"), F.asc("dst")]
    # The sort reads the edges twice, first to find its ranges.
    return sequential_index(stored(edges.select("src", "dst", "weight"), "ranked_edges"), order, "rank", start=1)


def author_vertices(authors: DataFrame) -> DataFrame:
    """``(author, id)``: dense ids for every distinct author item."""
    names = authors.select(F.explode("authors").alias("author"))
    return dense_index(names, "author")


def encode_lists(authors: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(authors array<long>)``: the author lists with names replaced by vertex ids, in the same order."""
    rows = stored(authors.select(F.monotonically_increasing_id().alias("_row"), "authors"), "author_lists")
    names = rows.select("_row", F.posexplode("authors").alias("pos", "author")).join(vertices, "author")
    return names.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("_l")).select(F.col("_l.id").alias("authors"))


def encoded_coauthor_edges(authors: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(src_id, dst_id, weight)``: the directed co-author graph by vertex ids.

    The names are replaced in the lists, which are far fewer than the edges."""
    return coauthor_edges(encode_lists(authors, vertices)).toDF("src_id", "dst_id", "weight")


def encode_edges(edges: DataFrame, vertices: DataFrame, name_col: str) -> DataFrame:
    """``(src_id, dst_id, weight)``: names replaced by vertex ids (two joins)."""
    v = vertices.select(F.col(name_col).alias("_name"), F.col("id"))
    return (
        edges.join(v.withColumnRenamed("_name", "src").withColumnRenamed("id", "src_id"), "src")
        .join(v.withColumnRenamed("_name", "dst").withColumnRenamed("id", "dst_id"), "dst")
        .select("src_id", "dst_id", "weight")
    )


def collaborator_counts(edges: DataFrame, undirected: bool = False) -> DataFrame:
    """``(author, collaborators, pairings)`` over a co-author graph.

    collaborators: distinct other names joined by an edge in either
    direction; pairings: edge weight summed over both ends, a self loop
    counted once.  Both are sums over the pairs of names.  With
    ``undirected=True`` the edges hold each pair once already and are not shuffled.
    """
    if not undirected:
        edges = edges.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.sum("weight").alias("weight"))
    loop = F.col("src") == F.col("dst")
    ends = F.when(loop, F.array("src")).otherwise(F.array("src", "dst"))
    return edges.select(F.explode(ends).alias("author"), F.when(loop, 0).otherwise(1).alias("other"), "weight").groupBy("author").agg(
        F.sum("other").alias("collaborators"), F.sum("weight").alias("pairings")
    )


# --------------------------------------------------------------------------
# paper similarity


def subject_word_bags(meta: DataFrame, words: DataFrame, subject: str = "math") -> DataFrame:
    """``(paper_id, words)``: stored bags of papers listed under ``subject``
    (a semi join: a bag appears once however many listings match)."""
    ids = meta.where(F.col("subject") == subject).select("paper_id")
    return words.join(ids, "paper_id", "left_semi")


def paper_vertices(bags: DataFrame) -> DataFrame:
    """``(paper_id, id)``: dense ids for the distinct papers of some bags."""
    return dense_index(bags, "paper_id")


def word_sets(bags: DataFrame, drop_empty: bool = True) -> DataFrame:
    """``(paper_id, ws array, n)``: the distinct words over all rows of a paper.

    The bags of a paper are brought together first, and its repeated words are
    removed before they are collected, so a paper stored many times never
    gathers more than its own vocabulary in one group.
    """
    postings = by_paper(bags, "words").select("paper_id", F.explode("words").alias("word")).distinct()
    sets = postings.groupBy("paper_id").agg(F.sort_array(F.collect_list("word")).alias("ws"))
    if not drop_empty:
        ids = bags.select("paper_id").distinct()
        sets = ids.join(sets, "paper_id", "left").select(
            "paper_id", F.coalesce("ws", F.array().cast("array<string>")).alias("ws")
        )
    return sets.select("paper_id", "ws", F.size("ws").alias("n"))


def _overlaps(sets: DataFrame, block_size: int) -> DataFrame:
    """``(src, dst, src_n, dst_n, shared)`` for every pair sharing a word."""
    postings = sets.select("paper_id", F.explode("ws").alias("word"), "n")
    pairs = pairs_sharing_key(postings, ["word"], "paper_id", ["n"], block_size)
    return pairs.groupBy("src", "dst", "src_n", "dst_n").agg(F.count("*").alias("shared"))


def _jaccard(shared: str = "shared", a: str = "src_n", b: str = "dst_n"):
    return F.col(shared) / (F.col(a) + F.col(b) - F.col(shared))


def similarity_edges(bags: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, both_directions: bool = True) -> DataFrame:
    """``(src, dst, weight)``: exact Jaccard of every two papers whose word sets
    overlap partially (0 < weight < 1), in both directions by default."""
    ov = _overlaps(word_sets(bags), block_size)
    one_way = ov.select("src", "dst", _jaccard().alias("weight")).where(F.col("weight") < 1.0)
    if not both_directions:
        return one_way
    both = F.explode(
        F.array(
            F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
            F.struct(F.col("dst").alias("a"), F.col("src").alias("b")),
        )
    )
    return one_way.select(both.alias("e"), "weight").select(
        F.col("e.a").alias("src"), F.col("e.b").alias("dst"), "weight"
    )


#: A paper is shuffled once for every so many papers that share one of its first words.  The pairs
#: of a block are mostly dropped where they meet, so it can be large.
PREFIX_BLOCK_SIZE = 8192


def _sketched_sets(words: DataFrame) -> DataFrame:
    """The stored word sets with a ``sketch``: bits that tell whether an odd number of the set's words falls on them."""
    hashes = F.transform("ws", lambda w: F.xxhash64(w))

    def part(k: int):
        def flip(bits, h):
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftrightunsigned(h, 8), F.lit(64)).cast("int"))
            return bits.bitwiseXOR(F.when(F.pmod(h, F.lit(SKETCH_WORDS)) == k, bit).otherwise(F.lit(0).cast("long")))

        return F.aggregate(hashes, F.lit(0).cast("long"), flip)

    return stored(word_sets(words).withColumn("sketch", F.array(*[part(k) for k in range(SKETCH_WORDS)])), "word_sets")


def _sketches_agree(threshold: float):
    """False only for pairs whose sketches prove a Jaccard below ``threshold``.

    Two sketches differ in at most as many bits as the sets differ in words."""
    apart = sum(F.bit_count(F.col("src_sketch")[k].bitwiseXOR(F.col("dst_sketch")[k])) for k in range(SKETCH_WORDS))
    return apart <= (F.col("src_n") + F.col("dst_n")) * F.lit((1 - threshold) / (1 + threshold)) + 1e-6


def _verify(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Exact Jaccard of candidate pairs from their word arrays, kept at >= threshold."""
    a = sets.select(F.col("paper_id").alias("src"), F.col("ws").alias("a_ws"), F.col("n").alias("a_n"))
    b = sets.select(F.col("paper_id").alias("dst"), F.col("ws").alias("b_ws"), F.col("n").alias("b_n"))
    scored = candidates.join(a, "src").join(b, "dst").select(
        "src", "dst", F.size(F.array_intersect("a_ws", "b_ws")).alias("shared"), "a_n", "b_n"
    )
    return scored.select("src", "dst", _jaccard("shared", "a_n", "b_n").alias("weight")).where(
        F.col("weight") >= threshold
    )


def similar_pairs_above(words: DataFrame, threshold: float = 0.5, block_size: int = PREFIX_BLOCK_SIZE) -> DataFrame:
    """``(src, dst, weight)``, src < dst: every pair of papers with Jaccard >= threshold.

    Exact prefix filtering (Bayardo, Ma and Srikant, WWW 2007; Xiao et al.,
    WWW 2008): words are ordered globally from rarest to most common; two
    sets with Jaccard >= t must share a word among the first
    ``n - ceil(t * n) + 1`` words of each set.  Candidates meeting in those
    prefixes must also pass the length filter, meet within the shorter
    ``n - ceil(2t / (1 + t) * n) + 1`` prefix of the smaller set, and pass a
    positional bound: if the last shared prefix word sits at positions i and
    j, the overlap is at most the shared prefix words plus
    ``min(|x| - i - 1, |y| - j - 1)``, which must reach
    ``t / (1 + t) * (|x| + |y|)``.  Survivors are verified exactly.  Common words rarely sit in a prefix, so the quadratic blow-up
    of frequent words is avoided.  Pairs whose
    sketches prove them dissimilar are dropped where they meet and never shuffled.
    """
    if not 0.0 < threshold <= 1.0:
        raise ValueError("threshold must be in (0, 1]")
    eps = F.lit(1e-9)
    sets = _sketched_sets(words)
    # Any order is exact; the common words, of which there are fewer than COMMON_SHARE, must come last to save candidates.
    df = stored(sets.select(F.explode("ws").alias("word")).groupBy("word").agg(F.count("*").alias("df")), "similar_pairs")
    common = F.broadcast(df.where(F.col("df") * COMMON_SHARE > df.agg(F.sum("df")).scalar()))
    ordered = (
        by_paper(sets, "ws").select("paper_id", F.explode("ws").alias("word"), "n", "sketch").join(common, "word", "left")
        .groupBy("paper_id")
        .agg(F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.sort_array(F.collect_list(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "word"))).alias("_o"))
    )
    keep = F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - eps) + 1
    ordered = stored(ordered.select("paper_id", "n", "sketch", F.slice("_o", 1, keep.cast("int"))["word"].alias("first")), "similar_pairs")
    prefix = ordered.select("paper_id", "n", "sketch", F.posexplode("first").alias("pos", "word"))
    cands = pairs_sharing_key(prefix, ["word"], "paper_id", ["n", "pos", "sketch"], block_size)
    lo, hi = F.least("src_n", "dst_n"), F.greatest("src_n", "dst_n")
    # The smaller set of a qualifying pair shares its first common word within
    # its first n - ceil(2t / (1 + t) * n) + 1 words, so rows met beyond that
    # point of the smaller set are not needed to find or bound the pair.
    def mid(n):
        return n - F.ceil(n * F.lit(2 * threshold / (1 + threshold)) - eps) + 1

    in_mid = F.when(
        F.col("src_n") <= F.col("dst_n"), F.col("src_pos") < mid(F.col("src_n"))
    ).otherwise(F.col("dst_pos") < mid(F.col("dst_n")))
    cands = cands.where((lo >= hi * F.lit(threshold) - eps) & in_mid & _sketches_agree(threshold))
    per_pair = cands.groupBy("src", "dst", "src_n", "dst_n").agg(
        F.count("*").alias("c"), F.max("src_pos").alias("i"), F.max("dst_pos").alias("j")
    )
    bound = F.col("c") + F.least(F.col("src_n") - F.col("i") - 1, F.col("dst_n") - F.col("j") - 1)
    need = F.ceil(F.lit(threshold / (1.0 + threshold)) * (F.col("src_n") + F.col("dst_n")) - eps)
    survivors = per_pair.where(bound >= need).select("src", "dst")
    return _verify(survivors, sets, threshold)


def similar_links(words: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(src, dst, weight)``: links that hold together all papers whose word sets have Jaccard >= ``threshold``.

    Of papers with equal word sets only the one with the smallest id is compared
    with others, and the rest are linked to it, so a thousand copies make a
    thousand links and not half a million.
    """
    sets = stored(word_sets(words), "word_sets")
    different = stored(sets.groupBy("ws").agg(F.min("paper_id").alias("src"), F.count("*").alias("copies")), "word_sets")
    copies = attach(sets, different, ["ws"], "copies", ["paper_id"]).where("paper_id <> src")
    pairs = similar_pairs_above(different.select(F.col("src").alias("paper_id"), F.col("ws").alias("words")), threshold)
    return stored(pairs.unionByName(copies.select("src", F.col("paper_id").alias("dst"), F.lit(1.0).alias("weight"))), "similar_links")


def linked_groups(links: DataFrame) -> DataFrame:
    """``(paper_id, group_id, papers)`` for every linked paper: its group's smallest id and size."""
    ends = links.select(F.explode(F.array("src", "dst")).alias("name"))
    groups = connected_components(links, ends)
    sizes = stored(groups.groupBy("component").agg(F.count("*").alias("papers")), "group_sizes")
    found = attach(groups, sizes, ["component"], "papers", ["name"])
    return found.select(F.col("name").alias("paper_id"), F.col("component").alias("group_id"), "papers")


def approx_similar_pairs(
    words: DataFrame,
    threshold: float = 0.5,
    bands: int = 40,
    rows: int = 4,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """``(src, dst, weight)``, src < dst: near-duplicate pairs by MinHash LSH.

    Each paper's word set gets ``bands * rows`` MinHash values (seeded 64-bit
    hashes of each word's hash, minimised in one map-side partial
    aggregation per paper); papers
    agreeing on all ``rows`` values of some band become candidates, found
    with the skew-safe pair enumeration per (band, signature).  A pair with
    Jaccard s is found with probability 1 - (1 - s^rows)^bands (over 0.99 at
    s = 0.6 with the defaults).  Every candidate is verified exactly, so
    returned weights are exact and at least ``threshold``.
    """
    k = bands * rows
    # Hashing dominates this job (k hashes per word), so the sets are spread
    # first; each word is hashed once and the k MinHash values are derived from
    # that 64-bit hash.
    sets = _sketched_sets(words)
    hashed = by_paper(sets, "ws").select("paper_id", "n", "sketch", F.explode(F.transform("ws", lambda w: F.xxhash64(w))).alias("h"))
    mins = hashed.groupBy("paper_id").agg(
        F.first("n").alias("n"), F.first("sketch").alias("sketch"), *[F.min(F.xxhash64(F.col("h"), F.lit(i))).alias(f"_h{i}") for i in range(k)]
    )
    signatures = F.array(
        *[F.xxhash64(*[F.col(f"_h{b * rows + r}") for r in range(rows)]) for b in range(bands)]
    )
    sigs = stored(mins.select("paper_id", "n", "sketch", signatures.alias("sigs")), "similar_pairs")
    buckets = sigs.select("paper_id", "n", "sketch", F.posexplode("sigs").alias("band", "sig"))
    pairs = pairs_sharing_key(buckets, ["band", "sig"], "paper_id", ["n", "sketch"], block_size)
    # Most pairs meet by chance; their sketches drop them before the rest is de-duplicated.
    return _verify(pairs.where(_sketches_agree(threshold)).select("src", "dst").distinct(), sets, threshold)


# --------------------------------------------------------------------------
# reference SQL (DuckDB, over the raw line tables)

_COAUTHOR_PAIRS = """
  SELECT paper_id, authors[i] AS src, authors[j] AS dst FROM (
    SELECT paper_id, authors, i, unnest(range(i + 1, len(authors) + 1)) AS j
    FROM (SELECT paper_id, authors, unnest(range(1, len(authors) + 1)) AS i FROM authors)
  )
"""

COAUTHOR_PAIRS_SQL = CORPUS_VIEWS_SQL + f"SELECT paper_id, src, dst FROM ({_COAUTHOR_PAIRS})"

COAUTHOR_EDGES_SQL = CORPUS_VIEWS_SQL + f"""
SELECT src, dst, count(*)::BIGINT AS weight FROM ({_COAUTHOR_PAIRS}) GROUP BY src, dst
"""

COAUTHOR_EDGES_UNDIRECTED_SQL = CORPUS_VIEWS_SQL + f"""
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*)::BIGINT AS weight
FROM ({_COAUTHOR_PAIRS}) GROUP BY least(src, dst), greatest(src, dst)
"""

RANKED_COAUTHOR_EDGES_SQL = CORPUS_VIEWS_SQL + f"""
SELECT src, dst, weight, (row_number() OVER (ORDER BY weight DESC, src, dst))::BIGINT AS rank
FROM (SELECT src, dst, count(*)::BIGINT AS weight FROM ({_COAUTHOR_PAIRS}) GROUP BY src, dst)
"""

AUTHOR_VERTICES_SQL = CORPUS_VIEWS_SQL + """
SELECT author, (row_number() OVER (ORDER BY author) - 1)::BIGINT AS id
FROM (SELECT DISTINCT author FROM paper_authors)
"""

ENCODED_COAUTHOR_EDGES_SQL = CORPUS_VIEWS_SQL + f"""
, v AS (SELECT author, (row_number() OVER (ORDER BY author) - 1)::BIGINT AS id
        FROM (SELECT DISTINCT author FROM paper_authors))
SELECT vs.id AS src_id, vd.id AS dst_id, e.weight
FROM (SELECT src, dst, count(*)::BIGINT AS weight FROM ({_COAUTHOR_PAIRS}) GROUP BY src, dst) e
JOIN v vs ON e.src = vs.author JOIN v vd ON e.dst = vd.author
"""

AUTHOR_COLLABORATOR_COUNTS_SQL = CORPUS_VIEWS_SQL + f"""
, e AS (SELECT src, dst, count(*)::BIGINT AS weight FROM ({_COAUTHOR_PAIRS}) GROUP BY src, dst),
  ends AS (SELECT src AS author, dst AS other, weight FROM e
           UNION ALL SELECT dst AS author, src AS other, weight FROM e WHERE src <> dst)
SELECT author, count(DISTINCT other) FILTER (WHERE other <> author)::BIGINT AS collaborators,
       sum(weight)::BIGINT AS pairings
FROM ends GROUP BY author
"""

_SUBJECT_BAGS = """
  SELECT * FROM words WHERE paper_id IN (SELECT paper_id FROM meta WHERE subject = 'math')
"""

SUBJECT_WORD_BAGS_SQL = CORPUS_VIEWS_SQL + f"SELECT paper_id, words FROM ({_SUBJECT_BAGS})"

PAPER_VERTICES_SQL = CORPUS_VIEWS_SQL + f"""
SELECT paper_id, (row_number() OVER (ORDER BY paper_id) - 1)::BIGINT AS id
FROM (SELECT DISTINCT paper_id FROM ({_SUBJECT_BAGS}))
"""

SIMILARITY_EDGES_SQL = CORPUS_VIEWS_SQL + f"""
, sets AS (SELECT paper_id, list_distinct(flatten(list(words))) AS ws
           FROM ({_SUBJECT_BAGS}) GROUP BY paper_id),
  pw AS (SELECT DISTINCT paper_id, unnest(ws) AS word FROM sets),
  sz AS (SELECT paper_id, count(*) AS n FROM pw GROUP BY paper_id),
  ov AS (SELECT a.paper_id AS src, b.paper_id AS dst, count(*) AS shared
         FROM pw a JOIN pw b ON a.word = b.word AND a.paper_id <> b.paper_id GROUP BY 1, 2)
SELECT ov.src, ov.dst, (shared / (sa.n + sb.n - shared))::DOUBLE AS weight
FROM ov JOIN sz sa ON ov.src = sa.paper_id JOIN sz sb ON ov.dst = sb.paper_id
WHERE shared < sa.n + sb.n - shared
"""

_SIMILAR_PAIRS = """
, pw AS (SELECT DISTINCT paper_id, unnest(words) AS word FROM words),
  sz AS (SELECT paper_id, count(*) AS n FROM pw GROUP BY paper_id),
  ov AS (SELECT a.paper_id AS src, b.paper_id AS dst, count(*) AS shared
         FROM pw a JOIN pw b ON a.word = b.word AND a.paper_id < b.paper_id GROUP BY 1, 2)
SELECT ov.src, ov.dst, (shared / (sa.n + sb.n - shared))::DOUBLE AS weight
FROM ov JOIN sz sa ON ov.src = sa.paper_id JOIN sz sb ON ov.dst = sb.paper_id
WHERE shared / (sa.n + sb.n - shared) >= 0.5
"""

SIMILAR_PAPERS_ABOVE_THRESHOLD_SQL = CORPUS_VIEWS_SQL + _SIMILAR_PAIRS

SIMILAR_PAPER_GROUPS_SQL = f"""
WITH pairs AS ({CORPUS_VIEWS_SQL} {_SIMILAR_PAIRS}),
  links AS (SELECT src, dst FROM pairs UNION SELECT dst, src FROM pairs),
  reach AS (
    WITH RECURSIVE r(name, label) AS (
      SELECT src, src FROM links UNION SELECT l.dst, r.label FROM r JOIN links l ON r.name = l.src
    )
    SELECT name, min(label) AS label FROM r GROUP BY name
  ),
  listed AS ({CORPUS_VIEWS_SQL}
    SELECT paper_id, list_sort(list(DISTINCT subject)) AS subjects FROM meta WHERE subject IS NOT NULL GROUP BY paper_id)
SELECT name AS paper_id, label AS group_id, count(*) OVER (PARTITION BY label) AS papers,
       coalesce(subjects, []::VARCHAR[]) AS subjects
FROM reach LEFT JOIN listed ON listed.paper_id = name
"""


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(name, component)``: the smallest name of each vertex's connected
    component in an undirected graph given as ``(src, dst)`` name pairs.

    Minimum-label propagation with pointer jumping: every round each vertex
    takes the smallest label among itself and its neighbours, then the label
    of its label.  Labels only decrease, so the loop always ends, when a
    round changes nothing; the jumps shorten label chains, so it usually
    takes far fewer rounds than the graph's diameter.  Each round is two shuffle joins and a partial-aggregated
    minimum (a hub vertex never gathers its neighbours in one task), and the
    labels are checkpointed so lineage stays one round deep.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = both.checkpoint()
    labels = vertices.select(F.col("name"), F.col("name").alias("label")).distinct().checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("name", "src"), "src").select(
            F.col("dst").alias("name"), "label"
        )
        spread_min = labels.unionByName(offered).groupBy("name").agg(F.min("label").alias("label"))
        parent = spread_min.select(F.col("name").alias("label"), F.col("label").alias("grand"))
        jumped = spread_min.join(parent, "label", "left").select(
            "name", F.coalesce(F.least("label", "grand"), F.col("label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "name").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select("name", F.col("label").alias("component"))
