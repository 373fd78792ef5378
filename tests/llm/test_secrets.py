"""Secret spans against Python's regular expressions; all credentials here are made up."""

import re

from salesmart.llm.secrets import KINDS, mask_secrets, with_secret_spans

QUOTED = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)" + QUOTED + r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")

KEY_ID = "AKIA" + "Q7" * 8
BARE = "aB3dE5gH7j" * 4
TEXTS = [
    None,
    "",
    "password: hunter2 and secret=token:abcdefg, token = 'short' TOKEN=\"longer.one\"",
    f"é😀 {KEY_ID} AKIA123 AKIAAKIA{'A' * 20} {'0af' * 9}g{'f' * 23}",
    f"secret={'ab' * 20} password=password=passwordpassword",
    f"nothing near {BARE} here",
    f"key {KEY_ID} and {BARE} at https://db.example.org/x",
    f"{BARE} " + "far away " * 100 + KEY_ID,
    "user: alice likes tea",
    "user: alice password: hunter2hunter2",
    "api_key=abcdef " * 500,
    "password: hunter2 and more",
    "password: hunter2 and more",
]


def certain(text):
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text) if len(m[0]) >= 24]
    return sorted(((start, KINDS.index(kind), end) for start, end, kind in spans))


def found_spans(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = with_secret_spans(documents).orderBy("doc_id").collect()
    return [[tuple(span) for span in row.secret_spans] for row in rows]


def test_certain_spans_equal_plain_patterns(spark, odd):
    texts = TEXTS + [row.text for row in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    for text, spans in zip(texts, found_spans(spark, texts), strict=True):
        assert [span for span in spans if span[1] < 3] == certain(text or "")


def test_weak_parts_need_their_complement_nearby(spark):
    kinds = [[KINDS[span[1]] for span in spans] for spans in found_spans(spark, TEXTS)]
    assert kinds[5] == []
    assert kinds[6] == ["access", "bare", "endpoint"]
    assert kinds[7] == ["access"]
    assert kinds[8] == []
    assert kinds[9] == ["account", "assign"]


def test_masking_leaves_the_rest_of_the_text(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    masked = {row.doc_id: row.text for row in mask_secrets(documents).collect()}
    assert masked[0] is None and masked[1] == "" and masked[8] == TEXTS[8]
    assert masked[6] == "key [secret] and [secret] at [secret]"
    assert masked[10] == "[secret] " * 500
