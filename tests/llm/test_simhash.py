import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ringledger.llm import hamming_trie
from ringledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_simhash_groups,
)
from tests.brute_force import connected_components
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_clashing_columns,
)
from tests.rows import collect_multiset


def _reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(value >> bit & 1 for value in hashes) > len(hashes) / 2
    )


def _generate_clustered_keys(count: int) -> list[int]:
    rng = random.Random(4)
    keys = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(keys) < count:
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted(set(keys))


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a tie of four", "ab " * 70_000],
    ids=lambda text: repr(text)[:12],
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint((text or "").encode()) == _reference_fingerprint(text)


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_walk_finds_each_pair_within_hamming_distance_once(budget, monkeypatch):
    monkeypatch.setattr(hamming_trie, "_PAIRS_PER_STEP", 200)
    keys = _generate_clustered_keys(400)
    root = np.array([[0], [len(keys)], [0], [len(keys)]])
    actual_pairs = [
        pair
        for batch in hamming_trie.walk(np.array(keys, np.uint64), root, 64, budget)
        for pair in zip(*batch)
    ]
    all_pairs = combinations(range(len(keys)), 2)
    assert sorted(actual_pairs) == [
        (a, b) for a, b in all_pairs if (keys[a] ^ keys[b]).bit_count() <= budget
    ]


@pytest.mark.parametrize("max_node_keys", [10_000, 100], ids=["whole", "split"])
def test_connected_components_are_independent_of_subtrie_splits(spark, max_node_keys):
    rng = random.Random(6)
    shared_prefix_keys = [0xFFFF << 48 | rng.getrandbits(48) for _ in range(1500)]
    neighbour_keys = [
        key ^ sum(1 << bit for bit in (rng.randrange(40, 48), 20, 3))
        for key in shared_prefix_keys[:300]
    ]
    keys = np.array(
        sorted({*_generate_clustered_keys(200), *shared_prefix_keys, *neighbour_keys}),
        np.uint64,
    )
    close_pairs = np.argwhere(np.triu(np.bitwise_count(keys[:, None] ^ keys) <= 3, 1))

    nodes = make_df(spark, "node long", zip(keys.view(np.int64).tolist()))
    edges = hamming_trie.find_spanning_edges(nodes, 3, max_node_keys).collect()
    assert connected_components(edges) == connected_components(
        keys.view(np.int64)[close_pairs].tolist()
    )


@pytest.mark.usefixtures("as_if_large")
def test_simhash_groups_match_brute_force(spark):
    base_text = generate_text(1, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 40) for n in range(20)),
        *(f"{base_text} {generate_text(n, n)}" for n in range(40)),
    ]
    rows = [
        *enumerate(texts),
        *[(100, base_text.upper())] * 2,
        (None, "one"),
        (None, "nameless and alone"),
    ]
    fingerprints = [_reference_fingerprint(text) for _, text in rows]
    pairs = ((a, b) for a in range(len(rows)) for b in range(a + 1))
    groups = connected_components(
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    expected = Counter(
        (
            rows[n][0],
            f"{fingerprints[n]:016x}",
            min((rows[m][0] for m in group if rows[m][0] is not None), default=None),
        )
        for group in groups
        for n in group
    )
    assert max(len({fingerprints[n] for n in group}) for group in groups) > 5
    assert (
        collect_multiset(
            find_simhash_groups(
                with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
            )
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b c"),
        *[(1, "A  b c")] * 3,
        (None, "a b c"),
        (2, "same id"),
        *[(None, "no id")] * 2,
    ]
    rows += [(4, None), (5, " ")]
    docs = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(1, "A  b c"), (2, "same id"), (None, "no id"), (4, None)]
    )


def test_handles_empty_input(spark):
    assert find_simhash_groups(make_df(spark, DOCUMENTS_SCHEMA)).collect() == []
