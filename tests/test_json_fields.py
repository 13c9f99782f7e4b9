from funnelworks.functions.json_fields import is_valid_json_object, parse_json_object

# Maps each body to its expected ``data``, or False if it is not a valid JSON object. Malformed bodies are synthetic.
BODIES = {
    '{"data": [1, 2]}': [1, 2],
    ' {"flaw": "x", "_seal": "y", "listed": [], "data": [3]} ': [3],
    '{"data": {"odd": "type"}}': None,
    "{}": None,
    '{"data": [1, 2]': False,
    '{"data": [1, oops, 2]}': False,
    '{"data": [1]} tail': False,
    '{"data": [1]}, {"data": [2]}': False,
    '{}], "listed": [{}, {"data": [1]}': False,
    '{}], "listed": [{"_seal": "a"}, {"data": [1]}, {"_seal": "a"}], "rest": [{}': False,
    '{"data": [1]}, {}]}': False,
    "{'data': [1]}": False,
    '[{"data": [1]}]': False,
    "null": False,
    "": False,
    None: False,
}


def test_parses_only_valid_objects_and_rejects_wrapper_injection(frame):
    bodies_df = frame("body string", *((body,) for body in BODIES))
    rows = bodies_df.select(
        "body",
        parse_json_object("body", "data: array<int>"),
        is_valid_json_object("body"),
    ).collect()
    assert {
        body: parsed is not None and parsed.data for body, parsed, _ in rows
    } == BODIES
    assert all(is_valid == (parsed is not None) for _, parsed, is_valid in rows)
