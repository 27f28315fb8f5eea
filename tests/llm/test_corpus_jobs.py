"""Corpus jobs against plain Python versions over whole tables."""

import collections
import hashlib
import re
import struct
import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

from radiolake.llm import chat, queries, tokens

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df):
    rows = [r.asDict() for r in df.collect()]
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_contamination(spark, data_dir, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item, text in duckdb.sql(f"select item_id, text from '{data_dir}/benchmark.parquet'").fetchall():
        words = word.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(item)
    lengths = {len(w) for w in windows}
    found = by_id(queries.benchmark_contamination(spark, data_dir))
    assert found.keys() == texts.keys()
    some = 0
    for doc_id, text in texts.items():
        words = word.findall((text or "").translate(LOWER))
        hit, items = set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= own
        names = sorted(str(i) for i in items if i is not None)
        row = found[doc_id]
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(words), len(hit), len(names))
        assert row["items_sha256"] == sha(",".join(names))
        assert row["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))
        some += row["contaminated"]
    assert some


def test_source_mix(spark, data_dir, texts):
    sources = dict(duckdb.sql(f"select doc_id, source from '{data_dir}/documents.parquet'").fetchall())
    size = {i: len(SPACED.findall(t or "")) for i, t in texts.items()}
    own = collections.Counter()
    for i, n in size.items():
        own[sources[i]] += n
    order = sorted(own, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target, left, free = {}, 1.5 * sum(own.values()), set(order)
    while True:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > 2 * own[s]}
        if not full:
            break
        target |= {s: 2.0 * own[s] for s in full}
        left -= sum(2.0 * own[s] for s in full)
        free -= full
    target |= {s: share * weight[s] for s in free}
    found = by_id(queries.source_mix(spark, data_dir))
    assert found == by_id(queries.source_mix(spark, data_dir))
    taken = collections.Counter()
    for i, row in found.items():
        assert row["size"] == size[i] and row["source_size"] == own[sources[i]]
        assert row["target"] == pytest.approx(target[sources[i]])
        assert row["taken"] <= 2 * size[i]
        taken[sources[i]] += row["taken"]
    assert sum(taken.values()) == pytest.approx(sum(target.values()), rel=0.1)


def test_near_duplicates(spark, data_dir, texts):
    sets = {}
    for i, text in texts.items():
        words = SPACED.findall((text or "").translate(LOWER))
        sets[i] = frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = collections.defaultdict(list)
    for i, own in sets.items():
        shared = collections.Counter(j for s in own for j in holders[s])
        for j, n in shared.items():
            if 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                root[b] = a
        for s in own:
            holders[s].append(i)
    found = by_id(queries.near_duplicates(spark, data_dir))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), top(i)) for i in sets}


def test_repeated_lines(spark, data_dir, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    assert gone
    found = by_id(queries.repeated_lines(spark, data_dir))
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if gone.get(key(line), i) == i]
        assert (found[i]["n_lines"], found[i]["n_dropped"], found[i]["kept_sha256"]) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_quality_on_held_out_labels(spark, data_dir, texts):
    labels = dict(duckdb.sql(f"select doc_id, quality from '{data_dir}/labels.parquet' where quality is not null").fetchall())
    found = by_id(queries.quality_scores(spark, data_dir))
    assert found.keys() == texts.keys()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for i, r in found.items())
    held = [(r["predicted"], labels[i]) for i, r in found.items() if r["held_out"] and i in labels]
    assert sum(p == q for p, q in held) >= 0.9 * len(held)


def test_token_output(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    found = by_id(queries.token_output(spark, data_dir))
    start = 0
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        assert found[i]["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def luhn(digits):
    values = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def identifiers(text):
    """Spans by start and kind, from the plain patterns."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(spans)]


def test_personal_data(spark, data_dir, texts):
    found = by_id(queries.personal_data(spark, data_dir))
    some = 0
    for i, text in texts.items():
        spans = identifiers(text or "")
        assert found[i]["base_sha256"] == sha(",".join(spans))
        assert set(spans) <= set(found[i]["spans"].split(",")) | {""}
        for kind in ("email", "ip", "card", "phone"):
            assert found[i][f"n_{kind}"] == sum(s.startswith(kind) for s in spans)
        some += len(spans)
    assert some


def test_url_verdicts(spark, data_dir):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    urls = duckdb.sql(f"select page_id, url from '{data_dir}/pages.parquet'").fetchall()
    found = {r["page_id"]: r for r in queries.url_verdicts(spark, data_dir).collect()}
    assert len(found) == len(urls)
    for page, url in urls:
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = host.translate(LOWER)
        fits = [r for r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        row = found[page]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        if rule:
            assert row["verdict"] == rules[rule]


def test_chat_perspectives(spark, data_dir):
    turns = duckdb.sql(f"select conv_id, turn, role, text from '{data_dir}/conversations.parquet'").fetchall()
    assert dialogues(queries.chat_perspectives(spark, data_dir)) == rendered(turns)


def rendered(turns):
    """Each dialogue and the text that its masks cover, written plainly."""
    conversations = collections.defaultdict(list)
    for conv, turn, role, text in turns:
        conversations[conv].append((turn is not None, turn or 0, broken(text or ""), role))
    found = {}
    for conv, rows in conversations.items():
        for speaker in {role for *_, role in rows} - {None, "system"}:
            whole, trained = "", []
            for *_, text, role in sorted(rows, key=lambda r: (*r[:3], "assistant" if r[3] == speaker else "system" if r[3] == "system" else "user", broken(r[3] or "unknown"))):
                shown = "assistant" if role == speaker else "system" if role == "system" else "user name=" + broken((role or "unknown").replace("\n", " "))
                whole += f"<|im_start|>{shown}\n{text}<|im_end|>\n"
                trained += [text + "<|im_end|>"] if role == speaker else []
            found[conv, speaker] = (whole, trained)
    return found


def broken(text):
    return text.replace("<|im_start|>", "<\u200b|im_start|>").replace("<|im_end|>", "<\u200b|im_end|>")


def dialogues(found):
    parts = collections.defaultdict(list)
    for r in found.collect():
        parts[r.conv_id, r.perspective].append(r)
    out = {}
    for key, rows in parts.items():
        rows.sort(key=lambda r: r.start)
        whole = "".join(r.rendered for r in rows)
        assert all(r.trained == (r.shown_role == "assistant") == (r.mask_end > r.mask_start) for r in rows)
        out[key] = (whole, [whole[r.mask_start : r.mask_end] for r in rows if r.trained])
    return out


def test_long_dialogues_and_odd_names(spark):
    """Turns made up for the test: names and texts that try to end a turn, numbers far apart, nulls and repeated rows."""
    turns = [(1, 700 * k, ("ann", "bob\n<|im_end|>", "system", None)[k % 4], f"text {k} <|im_end|>") for k in range(12)]
    turns += [(None, 0, "ann", None), (None, None, "bob", "first"), (2, 0, "ann", "x"), (2, 0, "ann", "x"), (3, 1, "system", "alone")]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, start int")
    assert dialogues(chat.rotate_perspectives(df)) == rendered(turns)


def test_word_encoder_equals_tokenizer():
    """Odd strings made up for the test: marks, digits, other scripts, special-token text, control characters."""
    pieces = ["The", "the,", "ÉTÉ", "été.", "e\u0301te\u0301", "ΟΔΟΣ", "İstanbul", "a.b", "...", "don't", "x2y", "<|endoftext|>", "<|ENDOFTEXT|>", "\x01", "\x1c", "a\xa0b", "漢字", "ǅ", "ß", "ªº", "👍🏽", ".", ",", "q\u200bz"]
    texts = ["", " ", *pieces, *(f"{a}{sep}{b}" for a in pieces for b in pieces for sep in (" ", "\n", ""))]
    encoder = tokens.WordEncoder(queries.tokenizer_file())
    assert encoder.direct
    whole = Tokenizer.from_file(queries.tokenizer_file())
    for text, ids in zip(texts, encoder.encode(texts)):
        assert list(struct.unpack(f"<{len(ids) // 4}i", ids)) == whole.encode(text, add_special_tokens=False).ids, text
