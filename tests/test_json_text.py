"""Test JSON canonicalization against Python's parser. The malformed inputs are synthetic."""

import json
import random
from decimal import Decimal

from pyspark.sql.functions import col

from evenkeel.functions.json_text import canonical_json
from tests.support import frame

CHARACTERS = [*'"\\/\n nudé\uff5e\uffff\U0001f600', "1e5]"]


def canonical(spark, texts):
    df = frame(spark, enumerate(texts), "n int, text string")
    return [
        text
        for _, text in sorted(df.select("n", canonical_json(col("text"))).collect())
    ]


def parse(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


def random_value(rng, depth=3):
    def random_string():
        return "".join(rng.choices(CHARACTERS, k=rng.randrange(4)))

    kind = rng.randrange(5 if depth else 3)
    if kind == 0:
        significand = rng.choice([0, 1, -15, 100, 10**37 + 1, 10**45 + 1])
        return Decimal(f"{significand}e{rng.choice([0, 0, -1, 2, -8, -37, -40, 90])}")
    if kind == 1:
        return random_string()
    if kind == 2:
        return rng.choice([None, True, False])
    members = [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return members if kind == 3 else {random_string(): member for member in members}


def random_json_encoding(rng, value):
    space = rng.choice(["", " ", "\n\t"])
    if isinstance(value, Decimal):
        return space + format(value, rng.choice("fffeE")) + space
    if isinstance(value, list):
        return f"[{','.join(random_json_encoding(rng, element) for element in value)}{space}]"
    if isinstance(value, dict):
        members = [
            f"{random_json_encoding(rng, k)}:{random_json_encoding(rng, v)}"
            for k, v in value.items()
        ]
        return f"{{{','.join(rng.sample(members, len(members)))}}}{space}"
    return space + json.dumps(value, ensure_ascii=rng.random() < 0.5)


def test_equivalent_encodings_produce_identical_lossless_output(spark):
    rng = random.Random(0)
    values = [random_value(rng) for _ in range(3000)]
    first, second = (
        canonical(spark, [random_json_encoding(rng, v) for v in values])
        for _ in range(2)
    )

    def assert_keys_sorted(pairs):
        assert [key for key, _ in pairs] == sorted(key for key, _ in pairs)

    assert first == second
    assert list(map(parse, first)) == values
    assert canonical(spark, first) == first
    for text in first:
        json.loads(text, object_pairs_hook=assert_keys_sorted)


def test_output_is_compact_and_preserves_array_order_and_null_members(spark):
    assert canonical(
        spark, ['{"b": [2, 1.50], "a": {"z": null, "Z": "\\u00e9 "}}']
    ) == ['{"a":{"Z":"é ","z":null},"b":[2,1.5]}']


def test_returns_null_unless_input_is_single_valid_json_value(spark):
    texts = [
        None,
        "",
        " ",
        '{"a":',
        '{"a":1} x',
        '{"a":1}{"b":2}',
        "[1]]",
        "1,2",
        "[1],[2]",
    ]
    texts += [
        '{"a":1,"a":1}',
        '[{"a":1,"\\u0061":2}]',
        "NaN",
        "[01]",
        "[01e2]",
        "{1e2:1}",
        "[1.]",
    ]
    texts += ["{'a':1}", '"\\ud83d"', '["\\ude00"]', '"a\nb"', "[-]", "[1e]"]
    assert canonical(spark, texts) == [None] * len(texts)


def test_large_documents_are_not_truncated(spark):
    for value in (
        {"k": "x\\" * 200_000, "z": 1},
        {"k": "\U0001f600\n" * 100_000, "z": [1] * 9999},
    ):
        assert json.loads(canonical(spark, [json.dumps(value)])[0]) == value


def test_deep_nesting_and_long_keys_do_not_affect_canonicalization(spark):
    rng = random.Random(1)
    texts = [random_json_encoding(rng, random_value(rng)) for _ in range(60)]
    texts += ['{"a":1,"a":1}', "[1 2]", "[1,]", "[[]{}]", '{"a"}', '"a']
    texts += ["tru e", "[}", "1]", '"\\x"']
    baseline = canonical(spark, texts)
    long_key = "k" * 50_001
    wrappers = [
        ('{ "b":[' * 500, '] ,"a":null}' * 500, '{"a":null,"b":[' * 500, "]}" * 500),
        (f'{{"{long_key}" : ', ', "k": 1.0}', f'{{"k":1,"{long_key}":', "}"),
    ]
    for prefix, suffix, canonical_prefix, canonical_suffix in wrappers:
        wrapped = canonical(spark, [prefix + text + suffix for text in texts])
        assert wrapped == [
            text and canonical_prefix + text + canonical_suffix for text in baseline
        ]
    near_depth_limit = ["[" * depth + "1e0" + "]" * depth for depth in range(995, 1002)]
    assert canonical(spark, near_depth_limit) == [
        t.replace("e0", "") for t in near_depth_limit
    ]
    assert (
        canonical(spark, [f'"{long_key}', f'"{long_key}" 1', "[" * 2000, "[]" * 2000])
        == [None] * 4
    )


def test_deep_nesting_is_canonicalized_without_stack_overflow(spark):
    depths = [*range(248, 253), 600, 996]
    texts = ['["]\\"]", ' + "[" * depth + "1" + "]" * depth + "]\n" for depth in depths]
    texts += ["[" + '{"a": []},' * 400 + "1]", '["' + "[" * 2000 + '"]']
    assert canonical(spark, texts) == ["".join(text.split()) for text in texts]
