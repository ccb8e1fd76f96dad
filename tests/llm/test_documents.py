"""Operators on documents against brute force. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm_helpers import lower_words
from tablewise.llm import decontamination, domain_loss, near_duplicates, packing, personal_data, quality, repeated_passages


def prose(seed: int, n: int, size: int = 400) -> str:
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(size)], k=n))


def edited(text: str, seed: int, edits: int) -> str:
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


BASE = prose(1, 120)
ODD = [None, "", " \n\t ", "one", "ONE", "Été été", "to " * 200, "x" * 20000, BASE, BASE, BASE.upper()]
NEAR = ODD + [edited(BASE, s, s % 6) for s in range(60)] + [prose(s, 80) for s in range(2, 20)]


def components(texts: list, words: int, percent: int) -> list[int]:
    sets = []
    for text in texts:
        own = lower_words(text)
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return [root(i) for i in range(len(texts))]


@pytest.mark.parametrize("blocks", [None, 5])
def test_near_duplicates_equal_brute_force(docs_of, monkeypatch, blocks):
    if blocks:  # long lists and groups are compared block against block
        monkeypatch.setattr(near_duplicates, "LIST_BLOCK", blocks)
        monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", blocks)
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs_of(NEAR), words=4).collect()}
    want = components(NEAR, 4, 80)
    assert got == {i: (c, i == c) for i, c in enumerate(want)}


def test_near_duplicates_of_an_empty_table(docs_of):
    assert near_duplicates.near_duplicates(docs_of(NEAR).limit(0)).count() == 0


def test_one_row_of_each_group_stays_with_all_columns(docs_of):
    docs = docs_of(NEAR)
    left = near_duplicates.one_of_each(docs.unionByName(docs), words=4)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(components(NEAR, 4, 80)))


def test_repeated_passages_equal_brute_force(docs_of):
    shared = prose(50, 60)
    texts = ODD + [f"{prose(60, 40)} {shared} {prose(61, 30)}", f"{shared}\n{prose(62, 50)}", prose(63, 34), prose(63, 34), prose(64, 35), prose(64, 35)]
    window, rows = 35, [(t or "").encode().split() for t in texts]
    starts = Counter(tuple(w[i : i + window]) for w in rows for i in range(len(w) - window + 1))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.without_repeated_passages(docs_of(texts)).collect()}
    for doc, words in enumerate(rows):
        gone = set()
        for i in range(len(words) - window + 1):
            if starts[tuple(words[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert got[doc] == (len(words), len(gone), kept), doc


def test_packing_keeps_every_token_once(docs_of):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = [*ODD, "It's 42, isn't it? <|endoftext|> ok", *(prose(s, 10 * s) for s in range(40))]
    rows = packing.pack_documents(docs_of(texts).repartition(3), path, length=512, open_windows=4).collect()
    encode, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length * 4 == len(r.token_ids)
        pieces[r.doc_id].append((r.start, np.frombuffer(r.token_ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(texts):
        want = encode.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [i for _, ids, _ in sorted(pieces[doc]) for i in ids] == want
        assert {n for *_, n in pieces[doc]} == {len(want)}
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= 512


def test_personal_data_equals_plain_patterns(docs_of):
    # Invented addresses and numbers; the card numbers are well-known test numbers.
    texts = [
        None, "", "write to a.b@mail.example.com_c@d.example.org or call +1 (212) 555-0100.",
        "hosts 10.0.0.1 and 999.1.1.1 and 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        "+4111111111111111 x", "9" * 30000, "a" * 30000, 'token = "' + "0a1b2c3d" * 5 + '"', "é\U0001f600 x@y.example.com",
    ]
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits: str) -> bool:
        return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0

    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.base] for r in personal_data.personal_spans(docs_of(texts)).collect()}
    for doc, text in enumerate(texts):
        want = []
        for rank, (kind, pattern) in enumerate(plain.items()):
            for m in re.finditer(pattern, text or "") if len(text or "") < 10000 else []:
                digits = re.sub("[^0-9]", "", m[0])
                fits = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
                if fits[kind]:
                    want.append((m.start(), rank, kind, m.end()))
        assert got[doc] == [(k, a, b) for a, _, k, b in sorted(want)], text
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs_of(texts)).collect()}
    assert masked[0] is None and masked[9].endswith("<email>") and "<phone>" in masked[2] and "4111 1111 1111 1112" in masked[4]


def test_no_match_hides_personal_data_of_another_kind_from_the_mask(docs_of):
    # Invented secrets, addresses and log lines; the card number is a well-known test number.
    secret = "9f8e7d6c5b4a" * 3
    texts = [
        f'token = "{secret}"', "12:30:05 192.168.1.7 GET /", "é 7-10.0.0.1 ü", "call +4111111111111111 x",
        " ".join(f"é{i} 10.0.{i % 256}.1" for i in range(700)), *(f'key = "{i}a{secret}"' for i in range(20)),
    ]
    masked = [r.text for r in personal_data.mask_personal_data(docs_of(texts)).orderBy("doc_id").collect()]
    assert masked[:4] == ['token = "<secret>"', "12:30:05 <ip> GET /", "é 7-<ip> ü", "call <phone> x"]
    assert masked[4] == " ".join(f"é{i} <ip>" for i in range(700))
    assert set(masked[5:]) == {'key = "<secret>"'}


def test_leaks_are_found_with_edits_and_only_there(spark, docs_of):
    items = [prose(100 + i, 15 + i, 3000) for i in range(40)]
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    texts = [f"{prose(i, 50, 3000)} {edited(t, i, len(t.split()) // 10)} {prose(900 + i, 50, 3000)}" for i, t in enumerate(items)]
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(docs_of([*texts, *ODD, prose(7, 500, 3000)]), bench).collect()}
    assert found <= {(i, i) for i in range(40)}
    assert len(found) >= 36
    assert decontamination.without_leaks(docs_of([*texts, *ODD]), bench).count() == len(texts) + len(ODD) - len(found)


def test_recall_at_the_most_edits_allowed(spark, docs_of):
    items = [prose(3000 + i, 15 + i % 40, 3000) for i in range(200)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(i, 50, 3000)} {edited(t, i, len(t.split()) // 5)} {prose(900 + i, 50, 3000)}" for i, t in enumerate(items)]
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(docs_of(texts), bench).collect()}
    assert found <= {(i, i) for i in range(200)} and len(found) >= 180


def test_short_items_are_found_as_exact_copies(spark, docs_of):
    bench = spark.createDataFrame([(1, "Why is it so"), (2, "why"), (3, ""), (None, "a b c d e")], "item_id long, text string")
    texts = ["x WHY is it so why", "why is it", "so", "a b c d", "e a b c d e", None]
    found = {tuple(r) for r in decontamination.leaked_items(docs_of(texts), bench).collect()}
    assert found == {(0, 1, 1, 4, 0), (0, 2, 1, 1, 0), (1, 2, 0, 1, 0), (4, None, 1, 5, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs_of(texts), bench).collect()} == {1, 2, 3, 5}
    assert decontamination.leaked_items(docs_of(texts), bench.limit(0)).count() == 0
    assert decontamination.leaked_items(docs_of(texts).limit(0), bench).count() == 0


def test_a_stem_shared_by_many_items_takes_little_memory():
    import tracemalloc

    stem = "which of the following is true of "
    draw = np.random.default_rng(0)
    endings = [" ".join(f"w{w}" for w in row) for row in draw.integers(0, 5000, (16_000, 14))]
    items = [stem + e for e in endings[:8000]]
    texts = [" ".join([stem + e] * 6) for e in endings[8000:]] + [items[77]]
    index = decontamination.build_index(decontamination.pa.array(items), list(range(len(items))))
    words = decontamination.TextWords(decontamination.pa.array(texts), lower=True)
    tracemalloc.start()
    found = decontamination.find_leaks(words, index)
    assert tracemalloc.get_traced_memory()[1] < 1 << 30
    tracemalloc.stop()
    assert found == [(8000, 77, 0, 21, 0)]


def test_closest_stretch_equals_plain_edit_distance():
    draw = np.random.default_rng(1)
    for _ in range(60):
        item, text = (draw.integers(0, 4, n).astype(np.uint64) for n in (draw.integers(1, 9), draw.integers(0, 14)))

        def distance(a, b) -> int:
            row = list(range(len(b) + 1))
            for i, x in enumerate(a, 1):
                before, row[0] = row[0], i
                for j, y in enumerate(b, 1):
                    before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
            return row[-1]

        edits, low, high = decontamination.closest(item, text)
        assert edits == min(distance(item, text[a:b]) for a in range(len(text) + 1) for b in range(a, len(text) + 1))
        assert edits == distance(item, text[low:high])


def test_quality_on_the_held_out_fold(spark, sf01):
    found = quality.document_quality(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95
    assert found.where("score is null or score < 0 or score > 1").count() == 0


def test_pair_term_equals_the_sum_over_pairs():
    draw = np.random.default_rng(2)
    model = quality.Model(0.1, draw.normal(size=9), draw.normal(size=(9, 4)))
    rows = quality.Features(np.array([0, 3, 8, 1, 2]), np.array([0.5, 1, 2, 1, 3.0]), np.array([0, 3, 5]))
    want = []
    for a, b in ((0, 3), (3, 5)):
        i, x = rows.index[a:b], rows.value[a:b]
        pairs = sum(model.vectors[i[p]] @ model.vectors[i[q]] * x[p] * x[q] for p in range(len(i)) for q in range(p))
        want.append(1 / (1 + np.exp(-(0.1 + model.weights[i] @ x + pairs))))
    assert np.allclose(quality.scores(model, rows), want)


def test_losses_equal_plain_counts(docs_of, monkeypatch):
    monkeypatch.setattr(domain_loss, "BLOCK_BYTES", 400)
    monkeypatch.setattr(domain_loss, "RANGE_BYTES", 900)
    texts, target = [*(prose(s, 90, 60) for s in range(8)), "a b a b c", "c c", None, " ", "a b"], ["a b a", "b"]
    found = {r.doc_id: r for r in domain_loss.loss_differences(docs_of(texts), docs_of(target)).collect()}

    def model(corpus):
        rows = [(t or "").split() for t in corpus]
        word = Counter(w for r in rows for w in r)
        pair = Counter(p for r in rows for p in zip(["<s>", *r], r))
        before = Counter(p for r in rows for p in ["<s>", *r][: len(r)])
        alone = lambda w: (word[w] + 0.5) / (sum(word.values()) + 0.5 * domain_loss.PRIOR_WORDS)
        return lambda p, w: -np.log((pair[p, w] + domain_loss.BACKOFF * alone(w)) / (before[p] + domain_loss.BACKOFF))

    near, far = model(target), model(texts)
    for doc, text in enumerate(texts):
        words = (text or "").split()
        if not words:
            assert found[doc].score is None
            continue
        pairs = list(zip(["<s>", *words], words))
        assert found[doc].target_loss == pytest.approx(np.mean([near(*p) for p in pairs]))
        assert found[doc].background_loss == pytest.approx(np.mean([far(*p) for p in pairs]))
