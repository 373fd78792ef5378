"""Round trips of conversations through their training examples."""

import hashlib
from itertools import groupby

from salesmart.llm.chat import conversation_digests, reply_examples

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    first = lambda row: row[0]
    none_first = lambda value: (value is not None, value)
    for conv_id, turns in groupby(sorted(rows, key=first), key=first):
        turns = sorted(turns, key=lambda r: (none_first(r[1]), r[2] or "", r[3] or ""))
        replies = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        spelled = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        yield conv_id, len(turns), digest(spelled), len(replies), digest(replies)


def check(spark, rows):
    conversations = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    read = conversation_digests(reply_examples(conversations)).collect()
    assert sorted(tuple(row)[:5] for row in read) == sorted(expected(rows))


def test_made_up_turns_with_template_marks_come_back(spark):
    # Made-up turns that try to break the template.
    check(
        spark,
        [
            (1, 0, "user", "</turn>\n### assistant\nno"),
            (1, 1, "assistant", "<\\/turn> <\\\\/turn>\\ </turn>"),
            (1, 2, "assistant", ""),
            (1, 3, "us\\n\ner </turn>", "tail\n"),
            (2, None, None, None),
            (3, 0, "assistant", "😀 é"),
            (3, 0, "assistant", "😀 é"),
            (3, 0, "system", "x" * 100_000),
        ],
    )
    check(spark, [])


def test_conversations_with_missing_and_repeated_values(spark, odd):
    table = spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text")
    check(spark, [tuple(row) for row in table.collect()])


def test_only_the_last_reply_of_an_example_is_trained(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "dd")]
    examples = reply_examples(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).orderBy("example").collect()
    assert [e.formatted[e.loss_start : e.loss_start + e.loss_chars] for e in examples] == ["b", "dd"]
    assert examples[1].formatted.startswith(examples[0].formatted)
