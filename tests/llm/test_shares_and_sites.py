"""Which paragraph a token counts for, and how far sites are shrunk, against plain Python. All texts are made up."""

import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.site_quality import site_posteriors
from ledgerloom.llm.token_attribution import paragraph_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_counts(tokenizer, text):
    """Tokens per paragraph: each counts where its middle byte lies, and for the earlier one on a boundary."""
    ends, at = [], 0
    for line in text.splitlines(keepends=True) if text else [""]:
        at += len(line.encode())
        ends.append(at)
    counts, begin = Counter(), 0
    for token in tokenizer.encode(text, add_special_tokens=False).ids:
        size = len(tokenizer.id_to_token(token))  # one character for each byte
        counts[next(i for i, end in enumerate(ends) if 2 * end >= 2 * begin + size)] += 1
        begin += size
    return [counts[i] for i in range(len(ends))]


def test_tokens_over_a_boundary_count_where_their_middle_lies(spark):
    draw = random.Random(5)
    pieces = ["one", " two", "\n", "\n\n", "\n\n\n\n", "  ", "é世", "x" * 9, "😀", ".\n"]
    texts = ["", "\n", "\n\n\n\n\n", *("".join(draw.choices(pieces, k=30)) for _ in range(60))]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = defaultdict(dict)
    for row in paragraph_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TOKENIZER).collect():
        found[row.doc_id][row.paragraph] = row.n_tokens
    for i, text in enumerate(texts):
        assert [found[i].get(k, 0) for k in range(len(plain_counts(tokenizer, text)))] == plain_counts(tokenizer, text)


def plain_shrink(groups):
    """{group: (n, total, prior)} -> {group: posterior}, with the prior's strength from the spread between groups."""
    count = sum(n for n, _, _ in groups.values())
    within = sum(n * p * (1 - p) for n, _, p in groups.values()) / count
    between = sum(n * ((t / n - p) ** 2 - p * (1 - p) / n) for n, t, p in groups.values()) / count
    strength = 1e6 if between <= within * 1e-6 else max(1.0, within / between - 1)
    return {key: (t + strength * p) / (n + strength) for key, (n, t, p) in groups.items()}


def test_small_sections_lean_on_their_site_and_small_sites_on_the_corpus(spark):
    sizes = {("a", "x"): (400, 0.9), ("a", "y"): (1, 0.1), ("b", "x"): (300, 0.2), ("b", None): (60, 0.4), (None, "x"): (2, 0.9)}
    rows = [(*key, share) for key, (n, share) in sizes.items() for _ in range(n)]
    found = {(r.site, r.section): r.posterior for r in site_posteriors(spark.createDataFrame(rows, "site string, section string, evidence double")).collect()}
    mean = sum(r[2] for r in rows) / len(rows)
    sites = defaultdict(lambda: [0, 0.0])
    for site, _, share in rows:
        sites[site][0] += 1
        sites[site][1] += share
    prior = plain_shrink({site: (n, total, mean) for site, (n, total) in sites.items()})
    expected = plain_shrink({key: (n, n * share, prior[key[0]]) for key, (n, share) in sizes.items()})
    assert found == pytest.approx(expected)
    assert found["a", "y"] > 0.5 and abs(found["a", "x"] - 0.9) < 0.01
