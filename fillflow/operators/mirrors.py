"""Detect copy trading: accounts that repeatedly make the same fills in the same second.

An account's tokens (``marks``) are its distinct combinations of second, contract, side and price.
Two accounts are linked if their token sets meet both a minimum overlap and a minimum Jaccard
similarity. The similarity join is exact, yet never cross joins the accounts in a busy second:

1. Accounts with the same shared tokens and the same number of unshared tokens are deduplicated to
   one representative (``leader``), so that a thousand exact copies cost no more than the original.
2. Prefix filter: each account's tokens are sorted from rare to common, and linked accounts must
   overlap in their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection", 2008).
3. In a busy market even rare tokens are shared by chance, so the join key is a signature of two
   tokens. Linked accounts have too few unshared tokens to separate all their shared ones, so some
   pair of shared tokens must be close together in both lists.
4. Remaining chance matches are pruned within that join using token bitmaps (Sandes et al., "Bitmap
   Filter", 2020). Pruned pairs are never emitted, shuffled or counted.
5. The candidate pairs are verified against their full token sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fillflow.functions.clock import floor_to_seconds
from fillflow.functions.money import money_sum, safe_divide
from fillflow.joins import salted_join, skew_join
from fillflow.operators.graph import connected_components
from fillflow.operators.ledger import aggregate_net_by_account, usable_fills
from fillflow.operators.ordered import (
    GroupSorter,
    group_count,
    running_count,
    transform_with_skew_handling,
)
from fillflow.schemas import ACCOUNT_KEY
from fillflow.sources.scratch import materialize, materialize_and_clean_up

_TOKEN_COLUMNS = ["second", "contract", "side", "price"]
_LEADER_COLUMNS = ["marks", "leader", "twins"]
_REACHES_PER_BLOCK = 1000
_BITMAP_WORDS = [f"word_{i}" for i in range(8)]


def _ceil_share(count: Column, share: Fraction) -> Column:
    scaled = count * share.numerator + (share.denominator - 1)
    return call_function("div", scaled, lit(share.denominator))


@dataclass(frozen=True)
class LinkRule:
    """Overlap and Jaccard similarity thresholds for linking two accounts."""

    min_shared: int = 5
    min_similarity: Fraction = Fraction(1, 3)

    def __post_init__(self) -> None:
        if self.min_shared < 2 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "A link needs two or more shared marks and a similarity in (0, 1]"
            )

    @property
    def reach(self) -> int:
        """Maximum rank distance between the two tokens of a signature.

        It is chosen so that fewer than one in ``min_shared`` of the tokens that linked accounts
        share can be followed by a wider gap.
        """
        unshared_per_shared = (1 - self.min_similarity) / self.min_similarity
        return math.floor(self.min_shared * unshared_per_shared) + 1

    def _wide_gaps(self, overlap: Column) -> Column:
        return _ceil_share(overlap, Fraction(1, self.min_shared)) - 1

    def meetings(self, overlap: Column) -> Column:
        """Return the signature matches required of a pair that must share ``overlap`` tokens."""
        return least(
            self._wide_gaps(overlap) + 1, overlap - self._wide_gaps(overlap) - 1
        )

    def left_after_meetings(self, overlap: Column) -> Column:
        """Return the minimum tokens remaining at a linked pair's last required signature match."""
        return overlap - self._wide_gaps(overlap) - self.meetings(overlap) + 1

    def needed_between(self, marks: Column, other_marks: Column) -> Column:
        """Return the minimum overlap that links two accounts with these token counts."""
        overlap_ratio = self.min_similarity / (1 + self.min_similarity)
        return greatest(
            _ceil_share(marks + other_marks, overlap_ratio), lit(self.min_shared)
        )

    def needed_at_least(self, marks: Column) -> Column:
        """Return the minimum overlap that can link an account of this token count to any other."""
        return greatest(_ceil_share(marks, self.min_similarity), lit(self.min_shared))


DEFAULT_RULE = LinkRule()


def _distinct_with_count(
    rows: DataFrame, keys: list[str], order_column: str, name: str
) -> DataFrame:
    """Deduplicate ``rows`` and add the distinct row count per ``keys`` group as column ``name``."""

    def add_group_count(df: DataFrame, sort_groups: GroupSorter) -> DataFrame:
        return (
            sort_groups(df.distinct(), order_column)
            .accumulate(**{name: group_count()})
            .rows
        )

    return transform_with_skew_handling(rows, keys, add_group_count)


def _group_identical_accounts(marks: DataFrame, rule: LinkRule) -> DataFrame:
    """Assign each linkable account to a group of duplicates, matched by a 128-bit fingerprint.

    ``marks`` is the account's token count, ``leader`` the smallest account id in its group and
    ``twins`` the group size.
    """
    is_shared = col("holders") > 1
    hashes = (
        when(is_shared, xxhash64(lit(seed), *_TOKEN_COLUMNS)) for seed in range(2)
    )
    profiles = materialize(
        marks.groupBy("account_id")
        .agg(
            F.count("*").alias("marks"),
            count_if(is_shared).alias("shared"),
            array(*map(bit_xor, hashes)).alias("fingerprint"),
        )
        .filter(col("shared") >= rule.needed_at_least(col("marks")))
    )
    profile_keys = ["marks", "shared", "fingerprint"]
    leaders = profiles.groupBy(profile_keys).agg(
        F.min("account_id").alias("leader"), F.count("*").alias("twins")
    )
    return skew_join(profiles, leaders, profile_keys).select(
        "account_id", "marks", "leader", "twins"
    )


def _rank_tokens(marks: DataFrame, sort_groups: GroupSorter) -> DataFrame:
    """Rank each account's tokens by descending frequency.

    The rank is the number of tokens ``remaining`` when scanning from the rarest.
    """
    # Break ties by hash so adjacent tokens are not adjacent in time; many accounts share those.
    hashed = marks.withColumn("mark_hash", xxhash64(*_TOKEN_COLUMNS))
    by_frequency_desc = sort_groups(
        hashed, desc("holders"), "mark_hash", *_TOKEN_COLUMNS
    )
    return by_frequency_desc.accumulate(remaining=running_count()).rows


def _build_signatures(leader_tokens: DataFrame, rule: LinkRule) -> DataFrame:
    """Pair each prefix token with the next ``rule.reach`` tokens and hash each pair."""
    remaining = col("remaining")
    # Partition long token lists into blocks that overlap by ``rule.reach`` to keep boundary pairs.
    block_size = rule.reach * _REACHES_PER_BLOCK
    primary_block = floor(remaining / block_size)
    blocks = sequence(primary_block, floor((remaining + rule.reach) / block_size))
    reach_window = (
        Window.partitionBy("leader", "block")
        .orderBy(remaining)
        .rowsBetween(-rule.reach, -1)
    )
    is_in_prefix = remaining >= rule.left_after_meetings(
        rule.needed_at_least(col("marks"))
    )
    return (
        leader_tokens.withColumn("block", explode(blocks))
        .withColumn("followers", collect_list("mark_hash").over(reach_window))
        .filter((col("block") == primary_block) & is_in_prefix)
        .withColumn("follower", explode("followers"))
        .select(
            xxhash64("mark_hash", "follower").alias("signature"),
            *_LEADER_COLUMNS,
            remaining,
        )
    )


def _build_bitmaps(leader_tokens: DataFrame) -> DataFrame:
    """Build each leader's ``bitmap``: its shared token count and the XOR of one bit per token."""
    token_hash = col("mark_hash")
    word_index = pmod(shiftright(token_hash, 6), len(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(token_hash, 64).cast("int")
    )
    words = (
        bit_xor(when(word_index == i, bit_mask).otherwise(0))
        for i in range(len(_BITMAP_WORDS))
    )
    fields = (
        value.alias(name) for value, name in zip(words, _BITMAP_WORDS, strict=True)
    )
    bitmap = struct(F.count("*").alias("held"), *fields)
    return leader_tokens.groupBy("leader").agg(bitmap.alias("bitmap"))


def _passes_bitmap_filter(first: Column, second: Column, min_overlap: Column) -> Column:
    """Check whether the Hamming distance between two bitmaps allows ``min_overlap`` shared tokens.

    Each differing bit implies at least one token that only one of the accounts has.
    """
    hamming_distance = sum(
        bit_count(first[name].bitwiseXOR(second[name])) for name in _BITMAP_WORDS
    )
    return hamming_distance <= first["held"] + second["held"] - 2 * min_overlap


def _meetings(leader_tokens: DataFrame, rule: LinkRule) -> DataFrame:
    """Return leader pairs as structs ``small`` and ``large``, one row per matching signature."""
    signatures = _build_signatures(leader_tokens, rule)
    signature_counts = _distinct_with_count(
        signatures, ["signature"], "leader", "signers"
    )
    shared_signatures = signature_counts.filter(col("signers") > 1)
    shared_signatures = materialize(
        skew_join(shared_signatures, _build_bitmaps(leader_tokens), ["leader"])
    )

    def select_join_side(side: str, rows: DataFrame) -> DataFrame:
        side_columns = (
            col(name).alias(f"{side}_{name}") for name in ("remaining", "bitmap")
        )
        return rows.select(
            "signature", "signers", struct(*_LEADER_COLUMNS).alias(side), *side_columns
        )

    token_count = col("marks")
    small = col("small")
    large = col("large")
    small_min_remaining = rule.left_after_meetings(
        rule.needed_between(token_count, token_count)
    )
    small_side = select_join_side(
        "small", shared_signatures.filter(col("remaining") >= small_min_remaining)
    )
    large_side = select_join_side("large", shared_signatures)
    min_overlap = rule.needed_between(small["marks"], large["marks"])
    passes_bitmap = _passes_bitmap_filter(
        col("small_bitmap"), col("large_bitmap"), min_overlap
    )
    is_in_prefix = least(
        "small_remaining", "large_remaining"
    ) >= rule.left_after_meetings(min_overlap)
    return (
        salted_join(large_side, small_side, ["signature"], "large.leader", "signers")
        .filter((small < large) & passes_bitmap & is_in_prefix)
        .select(small, large)
    )


def _find_candidate_pairs(leader_tokens: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the leader pairs with enough matching signatures."""
    min_overlap = rule.needed_between(col("small.marks"), col("large.marks"))
    match_counts = _meetings(leader_tokens, rule).groupBy("small", "large").count()
    return match_counts.filter(col("count") >= rule.meetings(min_overlap)).drop("count")


def _verify(
    candidates: DataFrame, leader_tokens: DataFrame, rule: LinkRule
) -> DataFrame:
    """Look up each token of the smaller account in the larger one, and keep the linked pairs."""
    small, large = col("small"), col("large")
    tokens = leader_tokens.select("leader", *_TOKEN_COLUMNS)
    return (
        skew_join(tokens, candidates.withColumn("leader", small["leader"]), ["leader"])
        .withColumn("leader", large["leader"])
        .join(tokens, ["leader", *_TOKEN_COLUMNS], "semi")
        .groupBy(small, large)
        .agg(
            F.count("*").alias("shared_marks"),
            count_distinct(col("second").cast("date")).alias("shared_days"),
        )
        .filter(
            col("shared_marks") >= rule.needed_between(small["marks"], large["marks"])
        )
    )


def _find_links(fills: DataFrame, rule: LinkRule) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate groups and the links between their leaders.

    A self-link means that the accounts in that leader's group are linked to each other.
    """
    return tuple(
        materialize_and_clean_up(
            fills.sparkSession, lambda: _run_similarity_join(fills, rule)
        )
    )


def _run_similarity_join(
    fills: DataFrame, rule: LinkRule
) -> tuple[DataFrame, DataFrame]:
    second = floor_to_seconds(col("filled_at"), 1)
    tokens = (
        usable_fills(fills)
        .withColumn("second", second)
        .select("account_id", *_TOKEN_COLUMNS)
    )
    tokens = materialize(
        _distinct_with_count(tokens, _TOKEN_COLUMNS, "account_id", "holders")
    )
    shared_tokens = tokens.filter(col("holders") > 1)

    duplicate_groups = materialize(_group_identical_accounts(tokens, rule))
    leaders = duplicate_groups.filter(col("account_id") == col("leader"))
    leader_tokens = skew_join(shared_tokens, leaders, ACCOUNT_KEY)
    leader_tokens = materialize(
        transform_with_skew_handling(
            leader_tokens, ACCOUNT_KEY, _rank_tokens, sized_by=shared_tokens
        )
    )

    leader = struct(*_LEADER_COLUMNS)
    self_pairs = (
        leaders.filter(col("twins") > 1).select(leader, leader).toDF("small", "large")
    )
    candidates = _find_candidate_pairs(leader_tokens, rule).unionByName(self_pairs)
    return duplicate_groups, _verify(candidates, leader_tokens, rule)


def find_mirrored_pairs(fills: DataFrame, rule: LinkRule = DEFAULT_RULE) -> DataFrame:
    """Return every pair of linked accounts, smaller id first, with its overlap and similarity."""
    duplicate_groups, pairs = _find_links(fills, rule)
    for side in ("small", "large"):
        member = struct("account_id", "marks").alias(f"{side}_twin")
        members = duplicate_groups.select("leader", "twins", member)
        pairs = pairs.withColumns(
            {name: col(side)[name] for name in ("leader", "twins")}
        )
        pairs = salted_join(
            members, pairs, ["leader"], f"{side}_twin.account_id", "twins"
        )

    first = least("small_twin", "large_twin")
    second = greatest("small_twin", "large_twin")
    overlap = col("shared_marks")
    is_self_link = col("small") == col("large")
    return pairs.filter(~is_self_link | (col("small_twin") < col("large_twin"))).select(
        first["account_id"].alias("account_a"),
        second["account_id"].alias("account_b"),
        overlap,
        first["marks"].alias("marks_a"),
        second["marks"].alias("marks_b"),
        "shared_days",
        safe_divide(overlap, first["marks"] + second["marks"] - overlap).alias(
            "similarity"
        ),
    )


def find_mirrored_groups(fills: DataFrame, rule: LinkRule = DEFAULT_RULE) -> DataFrame:
    """Return every linked account with its connected component in the link graph."""
    duplicate_groups, links = _find_links(fills, rule)
    small, large = col("small"), col("large")
    edges = links.select(small["leader"].alias("left"), large["leader"].alias("right"))
    components = connected_components(edges, "left", "right").toDF("leader", "group_id")

    # Each account is linked to every account in the group at the other end of a link, except itself.
    neighbour_count = large["twins"] - (small == large).cast("bigint")
    link_counts = (
        links.select(small["leader"].alias("leader"), neighbour_count.alias("links"))
        .union(links.filter(small != large).select(large["leader"], small["twins"]))
        .groupBy("leader")
        .agg(F.sum("links").alias("link_count"))
    )
    members = skew_join(
        duplicate_groups, components.join(link_counts, "leader"), ["leader"]
    )
    members = materialize(members.join(aggregate_net_by_account(fills), "account_id"))
    totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), money_sum("net").alias("group_net")
    )
    return skew_join(members, totals, ["group_id"]).select(
        "account_id", "group_id", "group_size", "link_count", "group_net"
    )
