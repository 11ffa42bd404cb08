import hashlib
import random

from eventsmith.llm.chat import TEMPLATE, escape, format_conversations, read_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string, loss int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escaping_is_reversible():
    pick = random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choices(["\\", "#", "###", "</turn>", " ", "\n", "é", "<", "/turn>"], k=pick.randint(0, 8)))
        assert unescape(escape(text)) == text


def test_round_trip_and_loss(spark):
    # Made-up turns, some of which contain the template's own markup.
    pick = random.Random(2)
    pieces = ["### User: ", " </turn>\n", "</turn>", "\\", "hi", "é", " ", "\n", "{role}"]
    rows = []
    for conv in range(40):
        for turn in range(pick.randint(1, 7)):
            text = pick.choice([None, "", "".join(pick.choices(pieces, k=5))])
            rows.append((conv, turn, pick.choice(["user", "assistant", "system", None, "tool: ###"]), text, 3))
    segments = format_conversations(spark.createDataFrame(pick.sample(rows, len(rows)), SCHEMA))
    got = {r.conv_id: r for r in read_conversations(segments).collect()}
    assert len(got) == 40
    for conv, r in got.items():
        own = [(role or "", text or "") for c, _, role, text, _ in rows if c == conv]
        trained = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), sha(trained))


def test_colons_in_role_names(spark):
    # Made-up turns that would look alike if a role could end at any colon.
    turns = spark.createDataFrame([(1, 0, "tool: x", "y", 0), (2, 0, "tool", "x: y", 0), (3, 0, "a\\", ": b", 0)], SCHEMA)
    written = format_conversations(turns)
    assert written.groupBy("conv_id").count().count() == 3
    by_conversation = {}
    for r in written.collect():
        by_conversation[r.conv_id] = by_conversation.get(r.conv_id, "") + r.segment
    assert len(set(by_conversation.values())) == 3
    got = {r.conv_id: r.turns_sha256 for r in read_conversations(written).collect()}
    assert got == {1: sha("tool: x\ny\n"), 2: sha("tool\nx: y\n"), 3: sha("a\\\n: b\n")}


def test_turn_order_and_text(spark):
    rows = [(1, 0, "system", "s", 0), (1, 1, "user", "q", 0), (1, 2, "assistant", "a", 0), (1, 3, "assistant", "b", 0), (2, None, "user", "u", 0)]
    out = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    first = [r for r in out if r.conv_id == 1]
    assert "".join(r.segment for r in first) == (
        "### System: s </turn>\n### User: q </turn>\n### Assistant: a </turn>\n### Assistant: b </turn>\n"
    )
    assert [r.segment for r in first if r.loss] == ["a", "b"]
    assert {r.turn for r in first if not r.in_order} == {3}
    assert {turn.loss for turn in TEMPLATE.turns.values()} == {True, False}


def test_no_turns(spark):
    assert read_conversations(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
    assert format_conversations(spark.createDataFrame([(None, 1, "user", "x", 0)], SCHEMA)).count() == 0
