"""Test chat formatting and parsing against a pure Python reference. All conversations are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.domain import InputError
from riskloom.llm.chat import (
    HEADER_TEMPLATE,
    INST_TEMPLATE,
    LEVELS,
    ChatTemplate,
    format_chats,
    parse_chats,
)
from tests.llm.chats import flatten_chats, make_turns_df
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns

VERBATIM, CONTROLS, LOOKALIKES = LEVELS
UNPADDED_TEMPLATE = ChatTemplate(
    "", {"assistant": ("{a}", "{end}")}, ("\n^role$", "&says;", "{end}")
)


def reference_render(
    turns: list[tuple[str, str]], template: ChatTemplate
) -> tuple[str, list[tuple[int, int]]]:
    def escape(content: str) -> str:
        for control in template.controls:
            content = re.sub(
                rf"({re.escape(control[0])})(?=\\*{re.escape(control[1:])})",
                r"\1\\",
                content,
            )
        return content

    text, spans = template.begin, []
    for role, message in turns:
        header, separator, footer = template.named
        prefix, suffix = template.roles.get(
            role, (header + escape(role) + separator, footer)
        )
        start = len((text + prefix).encode())
        text = text + prefix + escape(message)
        spans += [(start, len(text.encode()))] * (role == "assistant")
        text += suffix
    return text, spans


def test_uses_minimal_escape_level_per_conversation(spark):
    chats = {
        1: [
            ("system", "C:\\dir [x] <b>"),
            ("user", "é?"),
            ("assistant", "Sí"),
            ("tool", "42"),
        ],
        2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "<s>")],
        3: [("assistant", "<\\/s> or </s>")],
    }
    assert [
        tuple(row)
        for row in sorted(
            format_chats(make_turns_df(spark, flatten_chats(chats))).collect()
        )
    ] == [
        (
            1,
            "<s>[SYS] C:\\dir [x] <b> [/SYS][INST] é? [/INST][REPLY] Sí</s>[ROLE] tool [SAYS] 42 [/ROLE]",
            [(56, 59)],
            VERBATIM,
        ),
        (
            2,
            "<s>[INST] <\\/s>[\\INST] ok [\\/INST] [/INST][REPLY] <\\s></s>",
            [(50, 54)],
            CONTROLS,
        ),
        (3, "<s>[REPLY] <\\\\/s> or <\\/s></s>", [(11, 26)], LOOKALIKES),
    ]


@pytest.mark.parametrize(
    "template", [INST_TEMPLATE, HEADER_TEMPLATE, UNPADDED_TEMPLATE]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = Random(1)
    fragments = [" ", "\\", "\n", "🙂", "$1", *template.controls, *template.named]
    for control in template.controls:
        fragments += [
            control[0],
            control[1:],
            control[:-1],
            f"{control[0]}\\{control[1:]}",
        ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    def make_turn() -> tuple[str, str]:
        return (
            rng.choice(["user", "assistant", "system", make_adversarial_text()]),
            make_adversarial_text(),
        )

    chats = {
        conv_id: [make_turn() for _ in range(rng.choice([1, 1, 2, 11]))]
        for conv_id in range(600)
    }
    rows = parse_chats(
        format_chats(make_turns_df(spark, flatten_chats(chats)), template), template
    ).collect()
    assert {row.conv_id: row.turns for row in rows} == chats
    assert {row.escape_level for row in rows} == {VERBATIM, CONTROLS, LOOKALIKES}
    for row in rows:
        assert (row.formatted, row.loss_spans) == reference_render(
            chats[row.conv_id], template
        )
        assert row.loss_texts == [
            text for role, text in chats[row.conv_id] if role == "assistant"
        ]


def test_parser_returns_null_for_malformed_input(spark):
    malformed = [
        None,
        "",
        "[INST] a [/INST]",
        "<s>stray[INST] a [/INST]",
        "<s>[INST] a [/INST]stray",
        "<s>[INST] a</s>",
        "<s>[INST] [/INST]",
        "<s>[INST] a <s> [/INST]",
        "<s>[ROLE] tool [/ROLE]",
        "<s>[ROLE] a [SAYS] b [SAYS] c [/ROLE]",
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in (*malformed, "<s>", "<s>[INST]  [/INST]")], "text string"
    )
    parsed = dict(texts_df.select("text", INST_TEMPLATE.parse(F.col("text"))).collect())
    assert parsed == dict.fromkeys(malformed) | {
        "<s>": [],
        "<s>[INST]  [/INST]": [("user", "")],
    }


def test_handles_nulls_ties_duplicates_edge_case_texts_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "[" + "\\" * 300_000 + "INST] </s> é" * 50_000]
    rows = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "tool", "z"),
        (2, 0, "user", "a"),
        (2, None, None, None),
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, [*rows, (None, 0, "user", "nobody's")])
    )
    first, second = sorted(
        parse_chats(format_chats(turns_df.withColumn("turns", F.lit(1)))).collect()
    )
    assert (
        first.loss_texts
        == [turn.text for turn in first.turns]
        == [text or "" for text in texts]
    )
    assert second.turns == [
        ("", ""),
        ("tool", "z"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
    ]
    assert (
        second.loss_spans == []
        and parse_chats(format_chats(turns_df.limit(0))).count() == 0
    )


def test_long_conversation_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    turns_df = spark.range(60_000).selectExpr(
        "1 AS conv_id", "id AS turn", "string(id % 2) AS role", "'é' || id AS text"
    )
    chats_df = parse_chats(format_chats(turns_df, loss_roles=["1"]))
    chats_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert chats_df.first().loss_texts == [f"é{i}" for i in range(1, 60_000, 2)]


@pytest.mark.parametrize(
    ("named", "problem"),
    [
        (("<a>", "\n", "</a>"), "two characters"),
        (("<a>", "<b>", "x<a>y"), "overlap"),
        (("###", "<b>", "</a>"), "overlap"),
        (("<a>", "<b>", "<a> "), "of its own"),
    ],
)
def test_rejects_ambiguous_template(named, problem):
    with pytest.raises(InputError, match=problem):
        ChatTemplate("", {}, named)
