"""Operators across documents against brute force; all texts are made up for the tests."""

import random
from itertools import combinations

from vitalframe.llm import warc
from vitalframe.llm.conversations import format_conversations
from vitalframe.llm.jaccard import one_per_class, similarity_classes
from vitalframe.llm.sentences import remove_repeated_passages, split_sentences


def near_copies(rng):
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "one", "ONE", "two words"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randrange(20, 120))
        for _ in range(rng.randrange(1, 6)):
            copy = base[:]
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts + texts[10:14]


def test_classes_and_links_match_all_pairs(spark):
    texts = near_copies(random.Random(5))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kept_row int")
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    links, head = [0] * len(texts), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            x, y = sorted((head[a], head[b]))
            head = [x if h == y else h for h in head]
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity_classes(docs).collect()}
    assert got == {i: (head[i], links[i]) for i in range(len(texts))}
    kept = one_per_class(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(head))


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert similarity_classes(docs).count() == 5
    assert sorted(map(str, one_per_class(docs).collect())) == sorted(
        map(str, spark.createDataFrame([(1, "a b c d e f"), (None, None), (2, None)], docs.schema).collect()))
    assert one_per_class(docs.limit(0)).count() == 0 and similarity_classes(docs.limit(0)).count() == 0


def test_repeated_passage_stays_once(spark, texts):
    passage = "The quick brown fox jumps over the lazy dog near the old barn. It then runs home through fields of tall golden wheat. "
    rows = [(5, "Start here. " + passage + "End."), (3, passage + "Alone."), (9, "Odd! " + passage), (7, "The quick brown fox. Short.")]
    docs = spark.createDataFrame([*rows, *[(100 + i, t) for i, t in enumerate(texts)]], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed) for r in remove_repeated_passages(docs).collect()}
    assert got[3] == (rows[1][1], 0) and got[7] == (rows[3][1], 0)
    assert got[5] == ("Start here. End.", 2) and got[9] == ("Odd! ", 2)
    assert all(got[100 + i] == (t, 0) for i, t in enumerate(texts))
    assert all("".join(split_sentences(t or "")) == (t or "") for t in texts)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_passages_inside_sentences_stay_once(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows, passages = [], []
    for k in range(40):
        passage = rng.choices(vocabulary, k=50 + k)
        if k % 2:
            passage[20] += "."
        passages.append(passage)
        for copy in range(2):
            around = [rng.choices(vocabulary, k=rng.randrange(30)) for _ in range(2)]
            rows.append((2 * k + copy, " ".join(around[0] + passage + around[1]), len(around[0]), len(around[1])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, before int, after int")
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    for i, text, before, after in rows:
        if i % 2 == 0:
            assert got[i] == text
        else:
            w, left = text.split(), got[i].split()
            assert before + after <= len(left) <= before + after + 14
            assert left[:before] == w[:before] and left[len(left) - after:] == w[len(w) - after:]


def test_archive_round_trip(spark, workdir):
    long, odd = "<p>é</p>" * 30, "WARC/1.1\r\n\r\n" * 20
    rows = [(4, "http://a/\r\nX: y", long), (2, "http://b/", long), (7, None, long), (1, "u", "tiny"), (3, "u", "tiny"),
            (8, "u", None), (9, "u", odd), (None, "u", long)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    folder = workdir + "/archive"
    warc.write_archives(pages, folder)
    records = warc.read_records(spark, folder)
    assert records.count() == 3 * len(rows)
    got = {}
    for r in warc.assemble_captures(records).collect():
        fields = dict(r.metadata.fields)
        got[fields.get("page-id")] = (r.response.record_type, r.response.payload_bytes, fields.get("refers-to-page-id"))
        assert r.request.target_uri == r.response.target_uri
    size = len(long.encode())
    assert got == {"4": ("revisit", size, "2"), "2": ("response", size, None), "7": ("revisit", size, "2"),
                   "1": ("response", 4, None), "3": ("response", 4, None), "8": ("response", 0, None),
                   "9": ("response", len(odd), None), None: ("response", size, None)}


def test_captures_linked_from_either_side(spark):
    kind = ("record_id string, record_type string, concurrent_to array<string>, target_uri string, date string, "
            "payload_bytes long, payload_digest string, payload binary, fields map<string,string>")
    rows = [("q", "request", [], "u", None, 0, None, None, {}), ("r", "response", ["q"], "u", None, 1, "d", None, {}),
            ("m", "metadata", ["r"], "u", None, 0, None, None, {}), ("lost", "request", [], "u", None, 0, None, None, {})]
    got = warc.assemble_captures(spark.createDataFrame(rows, kind)).collect()
    assert [(r.record_id, r.request.record_id, r.metadata.record_id) for r in got] == [("r", "q", "m")]


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns.
    chat = ["hi", "hello", "how are you", "fine"]
    talks = {1: chat[:2], 2: chat, 3: chat[:3], 4: chat, 5: ["hi", "bye"], 6: [None], 7: chat[1:]}
    rows = [(c, i, "user" if i % 2 == 0 else None, t, 0) for c, ts in talks.items() for i, t in enumerate(ts)]
    rows += [rows[0], (None, 0, "user", "nobody", 0)]
    rows += [(8, i, "user", str(i), 0) for i in range(1100)] + [(9, i, "user", str(i), 0) for i in range(600)]
    log = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    got = {r.conv_id: (r.n_turns, r.text) for r in format_conversations(log).collect()}
    assert sorted(got) == [2, 5, 6, 7, 8]
    assert got[5][1] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>unknown\nbye<|im_end|>\n"
    assert got[8] == (1100, "".join(f"<|im_start|>user\n{i}<|im_end|>\n" for i in range(1100)))
    assert format_conversations(log.limit(0)).count() == 0
