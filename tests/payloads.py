"""Synthetic person payloads, many of them deliberately malformed."""

import json
import random

from millrace.schemas import PERSON_SCHEMA
from tests.support import EDGE_CASE_TEXTS

EDGE_CASE_PAYLOADS = [
    *[
        "",
        " ",
        "null",
        "42",
        '"done"',
        "true",
        "ping",
        "<retry/>",
        "[",
        "]",
        "{",
        "}",
        ",",
    ],
    *[
        "{}",
        "[]",
        "[null]",
        "[{},null]",
        "[1,2]",
        '[{"id":1},2]',
        '[{"id":1},""]',
        "[[{}]]",
    ],
    *["{'id':1}", '{"id":1,}', '[{"id":1},]', '{"id":01}', '{"id":NaN}', "{id:1}"],
    *[
        ' \t{"id":1}',
        '{"id":1},',
        '{"id":1} {"id":2}',
        '[{"id":1}] trailing',
        '\ufeff{"id":1}',
    ],
    *[
        '{"ID":1,"Name":"x"}',
        '{"id":1,"id":2}',
        '{"id":"x","id":2}',
        '{"id":1,"id":null}',
    ],
    *[
        '{"id":1,"id":"x"}',
        '{"id":1,"id":"1"}',
        '{"name":{"a":}}',
        '{"id":1,"name":"a\t}',
    ],
    *[
        '{"_flawed":"x","id":1}',
        '{"id":{"a":1,"a":2},"name":"x"}',
        '{"name":"a\\q}","id":1}',
    ],
    '{"id":{"x":{"a":1,"a":2},"salary":9},"name":"n","salary":5}',
    '[{"id":{"x":{"a":1,"a":2},"y":1},"name":"n"},{"id":2}]',
    '[{"id":"\\u0031","name":"~x","gender":{"a":"~1","b":["2"]},"salary":"+1"},{"id":" 1"}]',
    *[
        '[{"id":1}],"x":[{"id":2}]',
        '[{"id":1}]}',
        '[{"name":"a:","id" : "7"}]',
        '[{"id":".0"}]',
    ],
    *[
        '{"id":-0}',
        '{"id":1.0}',
        '{"id":1e2}',
        '{"id":""}',
        '{"name":"\\u00e9\\ud83d\\ude00"}',
    ],
    *['{"name":{"b" : [1, true], "a" : null}}', '{"origin":{"id":4},"salary":3}'],
]

_VALUES = [
    *[
        None,
        True,
        0,
        7,
        12,
        13,
        -5,
        1970,
        12.5,
        "12",
        2**31 - 1,
        2**31,
        -(2**31),
        10**30,
    ],
    *[[], [3], [{"id": 9}], {}, {"n": 3}, {"id": {"id": 5}}],
]


def random_record(rng: random.Random) -> dict:
    names = rng.sample([*PERSON_SCHEMA.names, "ID", "extra"], rng.randint(0, 7))
    return {
        name: rng.choice(rng.choice([_VALUES, _VALUES, EDGE_CASE_TEXTS]))
        for name in names
    }


def corrupt_payload(text: str, rng: random.Random) -> str:
    index = rng.randrange(len(text))
    corrupted = text[:index] + rng.choice(["", *'{}[]",:\t']) + text[index + 1 :]
    return rng.choice([text[:index], corrupted, text.replace('"salary"', '"id"')])


def random_payloads(count: int, seed: int = 0) -> list[str]:
    """Generate single-line JSON objects and arrays, about half randomly truncated or corrupted."""
    rng = random.Random(seed)
    payloads = []
    for _ in range(count):
        array = [random_record(rng) if rng.random() < 0.9 else None for _ in range(3)]
        value = rng.choice([random_record(rng), array])
        text = json.dumps(value, ensure_ascii=rng.random() < 0.5)
        payloads.append(rng.choice([text, corrupt_payload(text, rng)]))
    return payloads
