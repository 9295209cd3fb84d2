"""Field rules of the order API, as variant expressions.

Each stream value is parsed once with ``try_parse_json``: that refuses
malformed text, NaN and any key repeated at any level, and keeps each
field's JSON type, which ``schema_of_variant`` reports (``STRING``,
``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``VOID`` for a JSON
null, ``OBJECT<...>``, ``ARRAY<...>``; SQL NULL when the key is absent).
The rules, with no range checks:

* the top level is an object;
* ``order_id``, ``customer_id`` and ``country`` are JSON strings (empty ok);
* ``currency`` is absent or a string, never null (strict: present);
* ``items`` is an array, possibly empty, of objects whose ``product_id``,
  ``product_name`` and ``category`` are strings, whose ``unit_price`` is a
  finite number or a string holding one, and whose ``quantity`` is a whole
  number within 64 bits given as 2, 2.0 or "2" (2.5 fails; booleans are not
  numbers);
* unknown keys are allowed.

The whole check is one SQL expression.  One-element ``transform`` calls
bind intermediate values (the parsed document ``v``, its item list ``its``
and per-item facts ``c``) so each is computed once per record; the result
is turned into columns by ``inline``.

Asking every field for its type is most of the work.  A record written in the
schema's own order and plain types (see ``USUAL``) passes all rules by its
text alone, so it is read with ``from_json`` instead.  Both ways give the same
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"

# Whole numbers written as strings: optional sign, digits, optional ".000".
WHOLE_TEXT = r"^\\s*[+-]?[0-9]+(\\.0*)?\\s*$"
DIGITS = "[+-]?[0-9]+"

# Prices written as strings: a plain decimal number, with or without exponent.
NUMBER_TEXT = r"^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$"

ABSENT_CURRENCY = "currency is absent"
NOT_OBJECT = "value is not a JSON object without repeated keys"


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` bound to ``value`` (evaluated once)."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


# Facts about one item variant ``x``, computed once per item.  Its known fields
# ``f`` are looked up together; they are null where ``x`` is no object.
ITEM_FIELDS = ", ".join(f"{f}: variant" for f in (
    "product_id", "product_name", "category", "unit_price", "quantity"))
ITEM_FACTS = _let("f", f"try_variant_get(x, '$', 'struct<{ITEM_FIELDS}>')", (
    "named_struct("
    "'x', x, "
    "'f', f, "
    "'pid', schema_of_variant(f.product_id), "
    "'pname', schema_of_variant(f.product_name), "
    "'cat', schema_of_variant(f.category), "
    "'pk', schema_of_variant(f.unit_price), "
    "'qk', schema_of_variant(f.quantity), "
    "'price', try_variant_get(f.unit_price, '$', 'double'), "
    "'qnum', try_variant_get(f.quantity, '$', 'bigint'))"))

PRICE_OK = (
    f"coalesce(CASE WHEN c.pk IN {INT_TYPES} OR c.pk LIKE 'DECIMAL%' THEN true "
    f"WHEN c.pk = 'STRING' AND NOT try_variant_get(c.f.unit_price, '$', 'string') RLIKE '{NUMBER_TEXT}' THEN false "
    "WHEN c.pk IN ('DOUBLE', 'FLOAT', 'STRING') "
    "THEN NOT isnan(c.price) AND abs(c.price) < double('Infinity') "
    "ELSE false END, false)"
)

QUANTITY_OK = (
    f"coalesce(CASE WHEN c.qk IN {INT_TYPES} THEN true "
    "WHEN c.qk LIKE 'DECIMAL%' THEN try_variant_get(c.f.quantity, '$', 'decimal(38,18)') "
    "= cast(c.qnum AS decimal(38,18)) "
    "WHEN c.qk IN ('DOUBLE', 'FLOAT') THEN try_variant_get(c.f.quantity, '$', 'double') "
    "= cast(c.qnum AS double) "
    f"WHEN c.qk = 'STRING' THEN try_variant_get(c.f.quantity, '$', 'string') RLIKE '{WHOLE_TEXT}' "
    f"AND try_cast(regexp_extract(try_variant_get(c.f.quantity, '$', 'string'), '{DIGITS}', 0) AS bigint) IS NOT NULL "
    "ELSE false END, false)"
)

QUANTITY = (
    f"CASE WHEN c.qk = 'STRING' THEN try_cast(regexp_extract(try_variant_get(c.f.quantity, '$', 'string'), '{DIGITS}', 0) AS bigint) "
    "ELSE c.qnum END"
)

ITEM_RULES = (
    # The type of a whole object lists all its fields, so only an item without an id is asked for it.
    ("item is not an object", "c.pid IS NOT NULL OR coalesce(startswith(schema_of_variant(c.x), 'OBJECT'), false)"),
    ("item product_id is not a string", "coalesce(c.pid = 'STRING', false)"),
    ("item product_name is not a string", "coalesce(c.pname = 'STRING', false)"),
    ("item category is not a string", "coalesce(c.cat = 'STRING', false)"),
    ("item unit_price is not a finite number", PRICE_OK),
    ("item quantity is not a whole 64-bit number", QUANTITY_OK),
)


def _order_rules() -> list[tuple[str, str]]:
    rules = [(f"{f} is not a string", f"coalesce(schema_of_variant(v:{f}) = 'STRING', false)")
             for f in ("order_id", "customer_id", "country")]
    rules.append(("currency is not a string",
                  "coalesce(ck_currency = 'STRING', ck_currency IS NULL)"))
    rules.append(("items is not an array", "cks IS NOT NULL"))
    for reason, cond in ITEM_RULES:
        rules.append((reason, f"NOT coalesce(exists(cks, c -> NOT ({cond})), false)"))
    rules.append((ABSENT_CURRENCY, "ck_currency IS NOT NULL"))
    return rules


def _reasons() -> str:
    listed = ", ".join(f"CASE WHEN NOT ({cond}) THEN '{reason}' END"
                       for reason, cond in _order_rules())
    return (f"CASE WHEN v IS NULL OR NOT (v:order_id IS NOT NULL OR coalesce(startswith(schema_of_variant(v), 'OBJECT'), "
            f"false)) THEN array('{NOT_OBJECT}') "
            f"ELSE filter(array({listed}), r -> r IS NOT NULL) END")


TYPED_ITEMS = (
    "transform(cks, c -> named_struct("
    "'product_id', try_variant_get(c.f.product_id, '$', 'string'), "
    "'product_name', try_variant_get(c.f.product_name, '$', 'string'), "
    "'category', try_variant_get(c.f.category, '$', 'string'), "
    f"'unit_price', c.price, 'quantity', {QUANTITY}, "
    f"'line_total', c.price * {QUANTITY}))"
)


def _document() -> str:
    fields = ", ".join(f"'{f}', try_variant_get(v, '$.{f}', 'string')"
                       for f in ("order_id", "customer_id", "country", "currency"))
    body = f"named_struct('reasons', {_reasons()}, {fields}, 'items', {TYPED_ITEMS})"
    body = _let("ck_currency", "schema_of_variant(v:currency)", body)
    body = _let("cks", f"transform(try_variant_get(v, '$.items', 'array<variant>'), "
                       f"x -> {ITEM_FACTS})", body)
    return body


def _usual() -> str:
    """Pattern of records that pass every rule as they are written.

    Fields stand in the schema's order.  Before each of the order's own there may be one unknown field of
    a plain type, and one after them; their names differ, as a repeated key is refused.  Numbers are short
    enough to be exact.  Repeated groups are possessive, so long lists cost neither stack nor retries.
    """
    space = r"[ \t\n\r]*"
    # Control characters are listed, since a single set of characters is the fastest to match.
    plain = r'[^"\\' + "".join(rf"\x{i:02x}" for i in range(32)) + "]*"
    # Escaped surrogates are left to the full check.
    text = rf'"{plain}(?:\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{{4}}){plain})*+"'
    whole = r"(?:0|-?[1-9][0-9]{0,14}+)(?![0-9.eE])"
    number = r"(?:0|-?[1-9][0-9]{0,14}+)(?:\.[0-9]{1,9}+)?+(?![0-9.eE])"
    comma = f"{space},{space}"

    def field(name: str, value: str) -> str:
        return f'"{name}"{space}:{space}{value}'

    def unknown(n: int) -> str:
        taken = "".join(rf"|\{i}" for i in range(1, n))
        name = rf'(?!(?:order_id|customer_id|country|currency|items{taken})")([A-Za-z0-9_]++)'
        return field(name, f"(?:{text}|{number}|true|false|null)")

    item = comma.join(field(*f) for f in (("product_id", text), ("product_name", text), ("category", text),
                                          ("unit_price", number), ("quantity", whole)))
    item = rf"\{{{space}{item}{space}\}}"
    items = rf"\[{space}(?:{item}(?:{comma}{item})*+)?+{space}\]"
    known = [field("order_id", text), field("customer_id", text), field("country", text), field("currency", text), field("items", items)]
    fields = comma.join(f"(?:{unknown(n)}{comma})?+{f}" for n, f in enumerate(known, 1))
    return rf"\A{space}\{{{space}{fields}(?:{comma}{unknown(len(known) + 1)})?+{space}\}}{space}\z"


USUAL = _usual()
# Longer records are left to the full check, which has limits of its own.
USUAL_BYTES = 1_000_000
USUAL_FIELDS = ("order_id string, customer_id string, country string, currency string, items array<struct<"
                "product_id: string, product_name: string, category: string, unit_price: double, quantity: bigint>>")
USUAL_DOCUMENT = (
    "named_struct('reasons', cast(array() AS array<string>), 'order_id', d.order_id, 'customer_id', d.customer_id, "
    "'country', d.country, 'currency', d.currency, 'items', transform(d.items, i -> named_struct("
    "'product_id', i.product_id, 'product_name', i.product_name, 'category', i.category, "
    "'unit_price', i.unit_price, 'quantity', i.quantity, 'line_total', i.unit_price * i.quantity)))"
)


def checked_document(value_col: str = "value") -> Column:
    """Generator of one row of checked fields per record.

    Columns: ``reasons`` (every failed rule under the strict policy, so
    empty exactly when the record is strictly valid), ``order_id``,
    ``customer_id``, ``country`` and ``currency`` (as sent, null when absent)
    and typed, priced ``items`` (64-bit quantities; "2" and 2.0 read as 2,
    string prices as numbers; ``line_total = unit_price * quantity``).  As a
    generator it runs once per row, and filters on its columns stay above it.
    """
    # The parser stops after the first value.  Between "[" and ",0]" that value is
    # followed by a single 0 only if the text holds nothing else.
    text = f"cast({value_col} AS string)"
    parsed = f"try_variant_get(try_parse_json(concat('[', {text}, ',0]')), '$', 'array<variant>')"
    only = f"CASE WHEN size(parsed) = 2 AND is_valid_utf8({text}) THEN parsed[0] END"
    full = _let("parsed", parsed, _let("v", only, _document()))
    plain = _let("d", f"from_json({text}, '{USUAL_FIELDS}')", USUAL_DOCUMENT)
    usual = f"octet_length({text}) <= {USUAL_BYTES} AND is_valid_utf8({text}) AND {text} RLIKE r'{USUAL}'"
    return F.expr(f"inline(array(CASE WHEN {usual} THEN {plain} ELSE {full} END))")
