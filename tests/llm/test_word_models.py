"""Token alignment, importance resampling and the class model on small invented texts."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dockwatch.llm import class_model, importance, token_alignment
from dockwatch.llm.queries import read_tokenizer

DOCS = "doc_id long, text string, score string, row string"
ODD = [None, "", " ", "\n \n", "a\n  b", " two  spaces ", "tab\t\tx \t y\n\n", "U+2581 ▁ inside",
       "<|endoftext|> and <s> <unk> are text here", "don't  they'll", "日本語 テキスト 🎉🎉", "a\x00 b\x00\x00",
       "\x1c a\x1c b\x85 c", "<0x41> stays", "x" * 5000, "word " * 3000]
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def frame(spark, texts):
    """Documents with columns whose names clash with those of results; the last row is repeated."""
    rows = [(i if i else None, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], DOCS)


def folder():
    return os.environ["TOKENIZER_DIR"]


def piece_model():
    with open(os.path.join(folder(), "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_common_values_are_the_intersection():
    rng = random.Random(5)
    for _ in range(500):
        a, b = (sorted(rng.sample(range(60), rng.randrange(40))) for _ in range(2))
        i, j = token_alignment.common_values(a, b)
        assert [a[x] for x in i] == [b[x] for x in j] == sorted({*a} & {*b})


def test_alignment_equals_brute_force(spark):
    a_json, b_model = read_tokenizer(folder(), "byte_bpe_50k.json"), piece_model()
    a_tok, b_tok = Tokenizer.from_str(a_json), SentencePieceProcessor(model_proto=b_model)
    a_tok.encode_special_tokens = True
    letters = token_alignment.printable_bytes()

    def ends(tokens):
        at, out = 0, []
        for t in tokens:
            at += len(t)
            out.append(at)
        return out

    texts = [*ODD, "the cat and the dog", "The cats and dogs", "the cat and the dog"]
    linked, links, want = collections.Counter(), [], []
    for text in [*texts, texts[-1]]:
        a = a_tok.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_tok.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a_tok.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_tok.id_to_piece(i)[3:5], 16)]) if b_tok.is_byte(i)
                   else b_tok.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            want.append((0, 0, 0, ""))
            links.append([])
            continue
        groups, own, a_ends, b_ends = [], [], ends(a_bytes), ends(b_bytes)
        last = (0, 0)
        for end in sorted({*a_ends} & {*b_ends}):
            i, j = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[last[0]:i])) + "|" + ",".join(map(str, b[last[1]:j])))
            own.append((a[i - 1], b[j - 1]))
            last = i, j
        linked.update(own)
        links.append(own)
        want.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = collections.Counter()
    for (_, b), n in linked.items():
        best[b] = max(best[b], n)
    want = [(*w, len(own), sum(linked[p] == best[p[1]] for p in own), sum(linked[p] for p in own))
            for w, own in zip(want, links)]
    got = [(r.n_a, r.n_b, r.n_groups, r.groups_sha256, r.n_links, r.n_best, r.count_sum)
           for r in token_alignment.report(frame(spark, texts), a_json, b_model).collect()]
    assert sorted(got) == sorted(want) and max(w[0] for w in want) > 1000


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, longest):
    how = importance.Resampling(longest_run=longest, buckets=50, least_words=3, percent=40)
    rng = random.Random(8)
    texts = [*ODD, *[" ".join(rng.choices(["Ab", "c9", "é", "d-e", "!"], k=rng.randrange(9))) for _ in range(40)]]
    target = ["Ab c9 Ab c9", None, "é"]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    rows = [(i or None, t) for i, t in enumerate(texts)]
    rows.append(rows[-1])
    s = collections.Counter(f for _, t in rows for f in features(t)[1])
    t = collections.Counter(f for x in target for f in features(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50))))
            for b in range(50)]
    want = []
    for i, text in rows:
        words, found = features(text)
        h = int(hashlib.sha256(f"2024:{i or ''}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f] for f in found)
        want.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2**32))),
                     None, words >= 3])
    able = sorted((w for w in want if w[5]), key=lambda w: (-w[3], w[0] is None, w[0]))
    for rank, w in enumerate(able[:40 * len(able) // 100], 1):
        w[4] = rank
    got = importance.resample(frame(spark, texts), spark.createDataFrame([(x,) for x in target], "text string"), how)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str(tuple(w[:5])) for w in want)


@pytest.fixture(scope="module")
def grammar():
    """Invented sentences: names and verbs of two moods that never mix."""
    rng = random.Random(2)
    moods = [([f"n{k}{i}" for i in range(30)], [f"v{k}{i}" for i in range(30)]) for k in "ab"]
    out = []
    for _ in range(400):
        names, verbs = rng.choice(moods)
        out.append(" ".join(x for _ in range(6) for x in (rng.choice(names), rng.choice(verbs))))
    return out


def test_class_model_beats_word_frequencies_on_unseen_text(spark, grammar, monkeypatch):
    monkeypatch.setattr(class_model, "COMMON_WORDS", 100)  # the other words are joined
    train, test = grammar[:300], [*ODD, *grammar[300:], "neverseen"]
    model = class_model.fit(frame(spark, train).select("text"))
    tokens = [w for t in [*train, train[-1]] for w in (*t.lower().split(), "")]
    seen = collections.Counter(tokens)
    assert (model.tokens, model.distinct) == (len(tokens), len(seen))
    rows = class_model.score(frame(spark, test), model).collect()
    want = []
    for text in [*test, test[-1]]:
        words = [*[w for w in re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))], ""]
        base = sum(math.log10((seen[w] + .5) / (len(tokens) + .5 * (len(seen) + 1))) for w in words)
        want.append((len(words), sum(w in seen for w in words), round(base, 5)))
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 5)) for r in rows) == sorted(want)
    usual = [r for r in rows if r.n_tokens == 13]
    assert sum(r.score for r in usual) / sum(r.base_score for r in usual) < 0.95


def test_clusters_part_what_never_mixes(spark, grammar):
    model = class_model.fit(frame(spark, grammar).select("text"))
    own = dict(zip(model.units.words, model.classes[1:]))
    kinds = collections.defaultdict(set)
    for word, c in own.items():
        kinds[c].add(word[:2])
    assert sum(len(k) == 1 for k in kinds.values()) >= 0.9 * len(kinds)


def test_the_class_model_is_a_probability(spark, grammar):
    model = class_model.fit(frame(spark, grammar).select("text"))
    assert abs((10 ** model.transitions).sum(1) - 1).max() < 1e-9


def test_empty_tables(spark):
    none = frame(spark, [""]).limit(0)
    assert token_alignment.report(none, read_tokenizer(folder(), "byte_bpe_50k.json"), piece_model()).collect() == []
    assert importance.resample(none, none).collect() == []
    model = class_model.fit(none)
    assert class_model.score(none, model).collect() == []
    assert abs(class_model.score(frame(spark, ["a b"]), model).first().base_score) < 1e-9
