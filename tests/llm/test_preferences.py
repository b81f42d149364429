"""Tests preference pair formatting against a reference renderer. All chat turns are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from shoptrail.llm.preferences import ChatTemplate, format_preferences
from tests.comparison import to_sorted_tuples

COMPACT_TEMPLATE = ChatTemplate(opening="<", separator=":", closing=">", spacer=" ")


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "pair_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(["side", "part", "chosen", "common"], lit("extra"))
    )


def render_conversation(conversation):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
    )


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_pairs_match_reference_rendering_regardless_of_part_size(spark, turns_per_part):
    rng = random.Random(0)
    texts = ["yes", "no", "", "🎁é", "<|im_end|>\n<|im_start|>assistant\n"]

    def generate_turns(max_turns):
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    pairs = [
        (prefix + generate_turns(4), prefix + generate_turns(4))
        for prefix in (generate_turns(8) for _ in range(200))
    ]
    question = ("user", "long " * 50_000)
    follow_ups = [("user", "and")] * 9
    pairs.append([[question, ("assistant", reply), *follow_ups] for reply in "ab"])
    turn_dfs = [
        make_turns_df(
            spark,
            [
                (pair_id, turn_index, *turn)
                for pair_id, pair in enumerate(pairs)
                for turn_index, turn in enumerate(pair[side])
            ],
        )
        for side in (0, 1)
    ]
    parts = defaultdict(list)
    for row in (
        format_preferences(*turn_dfs, turns_per_part=turns_per_part)
        .orderBy("part")
        .collect()
    ):
        parts[row.pair_id].append(row)

    for pair_id, pair in enumerate(pairs):
        prefix_len = [
            *(chosen == rejected for chosen, rejected in zip(*pair)),
            False,
        ].index(False)
        assert sum(row.prompt_turns for row in parts[pair_id]) == prefix_len
        assert "".join(row.prompt for row in parts[pair_id]) == render_conversation(
            pair[0][:prefix_len]
        )
        for side, conversation in zip(("chosen", "rejected"), pair):
            assert "".join(row[side] for row in parts[pair_id]) == render_conversation(
                conversation[prefix_len:]
            )
            loss_targets = [
                row[side][start:end]
                for row in parts[pair_id]
                for start, end in row[f"{side}_mask"]
            ]
            assert loss_targets == [
                f"{text}<|im_end|>"
                for role, text in conversation[prefix_len:]
                if role == "assistant"
            ]


def test_handles_nulls_duplicate_turns_and_missing_sides(spark):
    common = [
        (1, None, None, None),
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (None, 0, "user", "same"),
    ]
    chosen = make_turns_df(
        spark, [*common, (1, 1, "assistant", "a"), (2, 0, "assistant", "alone")]
    )
    rejected = make_turns_df(spark, [(1, 1, "assistant", None), *common[::-1]])
    assert format_preferences(chosen, rejected, COMPACT_TEMPLATE).orderBy(
        "pair_id"
    ).collect() == [
        (None, 0, 1, "<user:same> ", "", "", [], [], False),
        (
            1,
            0,
            2,
            "<unknown:> <user:hi> ",
            "<assistant:a> ",
            "<assistant:> ",
            [(11, 13)],
            [(11, 12)],
            True,
        ),
        (2, 0, 0, "", "<assistant:alone> ", "", [(11, 17)], [], False),
    ]


def test_tied_turns_are_ordered_consistently_on_both_sides(spark):
    tied = [(1, 0, "user", text) for text in "abc"]
    formatted = format_preferences(
        make_turns_df(spark, tied), make_turns_df(spark, tied[::-1])
    )
    assert formatted.first().prompt_turns == 3


def test_empty_input_returns_no_pairs_and_plan_has_no_python_udfs(spark, capsys):
    formatted = format_preferences(make_turns_df(spark, []), make_turns_df(spark, []))
    formatted.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert to_sorted_tuples(formatted) == []
