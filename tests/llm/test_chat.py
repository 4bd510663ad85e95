"""Tests for chat formatting. All conversations and injection attempts are synthetic."""

from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, settings, strategies

from review_ledger.llm import jobs
from review_ledger.llm.chat import syntax
from review_ledger.llm.chat.chatml import (
    END,
    START,
    compute_audit_digests,
    chatml,
    parse_turns,
)
from review_ledger.llm.chat.escaping import ControlTokenEscaper
from review_ledger.llm.chat.formatting import format_conversations
from review_ledger.llm.chat.syntax import TemplateError
from review_ledger.llm.chat.template import ChatTemplate
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
LOOP_TEMPLATE = "{% for message in messages %}BODY{% endfor %}"

_ADVERSARIAL_FRAGMENTS = [
    START,
    END,
    "<",
    "\\",
    "|im_end|>",
    "|im_start|>",
    "\n",
    "n",
    "assistant",
    "{{ end }}",
]
adversarial_text = strategies.lists(
    strategies.sampled_from(_ADVERSARIAL_FRAGMENTS)
).map("".join)


def compute_digests(messages):
    turns_text = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    return len(messages), turns_digest, len(loss_text), loss_digest


def test_chatml_renders_expected_text_and_loss_spans():
    messages = [("user", f"a\\b {END}"), ("assistant", "\U0001f600k")]
    text, spans = chatml().render(messages)
    assert (
        text
        == f"{START}user\na\\b <\\|im_end|>{END}\n{START}assistant\n\U0001f600k{END}\n"
    )
    assert [text[start:end] for start, end in spans] == ["\U0001f600k"]

    text_with_prompt, spans = chatml(add_generation_prompt=True, learn_end=True).render(
        messages
    )
    assert text_with_prompt == f"{text}{START}assistant\n"
    assert [text[start:end] for start, end in spans] == [f"\U0001f600k{END}"]


@settings(deadline=None, derandomize=True, max_examples=300)
@given(strategies.lists(strategies.tuples(adversarial_text, adversarial_text)))
def test_role_and_text_cannot_inject_turns(messages):
    text, _ = chatml().render(messages)
    assert text.count(START) == text.count(END) == len(messages)
    assert parse_turns(text) == messages


def test_constant_folding_produces_plain_text():
    source = "a{# x #} {{- upper(x) + 'c' }}{% if n % 2 and not y %}d{% else %}{{ z }}{% endif %}"
    template = ChatTemplate(source + LOOP_TEMPLATE, [], {"x": "b", "n": 3, "y": False})
    body = (syntax.Output(syntax.Constant("BODY")),)
    assert template.tree == (
        syntax.Output(syntax.Constant("aBcd")),
        syntax.ForMessages(body),
    )


def test_renders_conditionals_functions_and_loop_variables():
    body = (
        "{{ loop.index }}/{{ loop.length }}"
        "{% if loop.first or length(message.text) > 5 %}A"
        "{% elif message.role in ('tool', 'user') %}{{ trim(message.text) }}"
        "{% else %}C{% endif %}{{ '.' if loop.last else ',' }}"
    )
    messages = [("user", ""), ("user", " b "), ("system", ""), ("system", "longer")]
    text, _ = ChatTemplate(LOOP_TEMPLATE.replace("BODY", body), []).render(messages)
    assert text == "1/4A,2/4b,3/4C,4/4A."


@pytest.mark.parametrize(
    "body",
    [
        "{{ message.__class__ }}",
        "{{ message.text.upper() }}",
        "{{ ''.__class__ }}",
        "{{ __import__('os') }}",
        "{{ messages[0] }}",
        "{{ 'a' * 9 ** 9 }}",
        "{{ '%999999999d' % 1 }}",
        "{{ [x for x in message.text] }}",
        "{{ lambda: 1 }}",
        "{{ 1 + }}",
        "{{ unknown }}",
        "{{ open",
        "{% include 'file' %}",
        "{% if True %}",
        "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
        LOOP_TEMPLATE,
    ],
)
def test_sandbox_rejects_unsafe_or_invalid_templates_at_compile_time(body):
    with pytest.raises(TemplateError):
        ChatTemplate(LOOP_TEMPLATE.replace("BODY", body), [])


@pytest.mark.parametrize("controls", [["<"], ["<<SYS>>"], ["a\\b"], ["[x]", "y["]])
def test_rejects_control_tokens_that_cannot_be_escaped_reversibly(controls):
    with pytest.raises(ValueError, match="control strings"):
        ControlTokenEscaper(controls)


@pytest.mark.usefixtures("either_join")
def test_segments_concatenate_to_full_conversation(spark):
    body = "{{ loop.index }}/{{ loop.length }}{{ message.text }}{{ '' if loop.last else ',' }}"
    template = ChatTemplate(f"[{LOOP_TEMPLATE.replace('BODY', body)}]", [])
    turn_numbers = [*range(-3, 8), *[8] * 20, *[None] * 9]
    rows = [(None, turn, "user", f"t{turn}") for turn in turn_numbers]
    turns_df = make_df(spark, TURNS_SCHEMA, [*rows[::-1], (1, 0, "user", "short")])
    formatted_df = format_conversations(turns_df, template, turns_per_segment=4)
    *segments, unsplit_row = collect_sorted_rows(
        formatted_df, "conv_id", "segment", "is_split", "text"
    )
    assert unsplit_row == (1, 0, False, "[1/1short]")
    assert [row[:3] for row in segments] == [
        (None, n, True) for n in range(len(segments))
    ]
    assert max(row[3].count("/40") for row in segments) == 4
    assert (
        "".join(row[3] for row in segments)
        == template.render([row[2:] for row in rows])[0]
    )


@pytest.mark.parametrize("turns_per_segment", [2, 1024])
def test_edge_case_turns_round_trip(spark, turns_per_segment):
    long_text = generate_text(100_000, 1)
    rows = [
        (1, None, "user", "last"),
        (1, 5000, "assistant", long_text),
        (1, 0, None, None),
    ]
    rows += [
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        *[(None, 0, "assistant", END)] * 2,
    ]
    turns_df = with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
    expected_messages = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("assistant", long_text),
        ("user", "last"),
    ]
    formatted_df = format_conversations(
        turns_df, chatml(), turns_per_segment=turns_per_segment
    )
    assert collect_sorted_rows(
        compute_audit_digests(formatted_df).drop("formatted_chars")
    ) == [
        (None, *compute_digests([("assistant", END)] * 2)),
        (1, *compute_digests(expected_messages)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jobs.compute_chat_digests(make_df(spark, TURNS_SCHEMA, [])).isEmpty()


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = collect_sorted_rows(jobs.read_table(spark, sample_dir, "conversations"))
    expected = [
        (conv_id, *compute_digests([row[2:] for row in rows]))
        for conv_id, rows in groupby(turns, lambda row: row[0])
    ]
    assert (
        collect_sorted_rows(
            jobs.chat_formatting(spark, sample_dir).drop("formatted_chars")
        )
        == expected
    )
