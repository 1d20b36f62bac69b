"""Chat records of any known layout as canonical turns, and turns as training text.

The hash of a record's nested field paths selects a declarative mapping: where
the turns are, and which fields hold role and text. Only paths that some mapping
uses are hashed, so other fields don't matter. Turns become text between markers, in which control characters of the
turns' own texts are escaped, so that the text can be read back.
"""

from __future__ import annotations

import json
import re
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from .words import slices


@dataclass(frozen=True)
class Layout:
    """How to read turns: a list of them at ``turns`` with ``role`` and ``text`` fields, or one field per role in ``fields``."""

    name: str
    paths: tuple[str, ...]
    turns: str | None = None
    role: str | None = None
    text: str | None = None
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict, hash=False)  # other names of roles


LAYOUTS = (
    Layout("turn", ("role", "text"), role="role", text="text"),
    Layout("messages", ("messages[].content", "messages[].role"), "messages", "role", "content"),
    Layout("exchange", ("conversations[].from", "conversations[].value"), "conversations", "from", "value",
           roles={"human": "user", "gpt": "assistant"}),
    Layout("instruction", ("instruction", "output"), fields=(("user", "instruction"), ("assistant", "output"))),
    Layout("instruction with input", ("input", "instruction", "output"),
           fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("prompt", ("completion", "prompt"), fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("question", ("answer", "question"), fields=(("user", "question"), ("assistant", "answer"))),
    Layout("system and question", ("question", "response", "system_prompt"),
           fields=(("system", "system_prompt"), ("user", "question"), ("assistant", "response"))),
)


def field_paths(value: object, known: Container[str] = (), path: str = "") -> set[str]:
    """Paths of the innermost fields; ``[]`` stands for each element of a list. What lies below a ``known`` path belongs to it."""
    if path in known:
        return {path}
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, known, f"{path}.{k}" if path else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, known, path + "[]")} or {path + "[]"}
    return {path}


def fingerprint(paths: Iterable[str]) -> str:
    """The hash of a set of field paths, in any order."""
    return xxhash.xxh64_hexdigest("\n".join(sorted(paths)))


def recognize(paths: set[str], layouts: Iterable[Layout]) -> Layout | None:
    """The layout that uses most of ``paths``, of those whose own are all there; of equals, one with a list of turns, then the first."""
    fitting = [layout for layout in layouts if paths.issuperset(layout.paths)]
    return max(fitting, key=lambda layout: (len(layout.paths), layout.turns is not None), default=None)


def plain(value: object) -> str:
    """A text as it is; a list of content parts as their texts in a row; anything else as JSON."""
    if isinstance(value, list):
        return "".join(plain(v["text"] if isinstance(v, dict) and isinstance(v.get("text"), str) else v) for v in value)
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def read_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """(role, text) in order. Fields of a null or empty text are left out where each role has a field of its own.

    A missing role or text is empty; a turn without fields is a text.
    """
    if layout.fields:
        return [(role, plain(record[name])) for role, name in layout.fields if record[name] or role == "assistant"]
    turns = [t if isinstance(t, dict) else {layout.text: t} for t in (record[layout.turns] if layout.turns else [record])]
    roles = [plain(t.get(layout.role)) for t in turns]
    return [(layout.roles.get(role, role), plain(t.get(layout.text))) for role, t in zip(roles, turns)]


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Replace the JSON text in column ``record`` by ``fingerprint``, ``layout`` and ``turns`` (role and text).

    The fingerprint is the hash of those of the record's paths that any layout uses; it selects the layout.
    A fingerprint that is new is matched to the layout which uses most of its paths, once. Null and missing roles and texts are empty. A record that is null, no JSON object, or
    of no known layout keeps its row, with a null ``layout`` and no turns. Repeated
    rows stay; other columns stay, but for those named like the new ones.
    """
    known = frozenset(path for layout in layouts for path in layout.paths)
    selected: dict[str, Layout | None] = {fingerprint(layout.paths): layout for layout in layouts}

    @F.pandas_udf("fingerprint string, layout string, turns array<struct<role: string, text: string>>")
    def convert(texts):
        import pandas as pd

        rows = []
        for text in texts:
            try:
                value = json.loads(text) if text is not None else None
            except ValueError:
                value = None
            mark = layout = None
            if isinstance(value, dict):
                paths = field_paths(value, known) & known
                mark = fingerprint(paths)
                if mark not in selected:
                    selected[mark] = recognize(paths, layouts)
                layout = selected[mark]
            turns = [{"role": r, "text": t} for r, t in read_turns(value, layout)] if layout else []
            rows.append((mark, layout and layout.name, turns))
        return pd.DataFrame(rows, columns=["fingerprint", "layout", "turns"])

    kept = [c for c in records.columns if c not in (record, "fingerprint", "layout", "turns")]
    return records.select(*kept, convert(record).alias("_found")).select(*kept, "_found.*")


TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.)*)</turn>\n", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
LEARNED = "assistant"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\<").replace(">", "\\>")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> str:
    return f"<turn {escape(role)}>{escape(text)}</turn>\n"


def read_back(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs that ``format_turn`` wrote."""
    return ((unescape(m[1]), unescape(m[2])) for m in TURN.finditer(formatted))


def format_conversations(turns: DataFrame, conversation: str, *order: Column | str, part_chars: int = 1_000_000) -> DataFrame:
    """One training text per conversation from one row per turn (``role``, ``text``), in ``order``.

    Returns the conversation's id, ``part``, ``formatted`` and ``loss_spans``:
    start and length, in code points, of the assistant's texts in ``formatted``. A
    text over ``part_chars`` goes on in a row with the next ``part``, cut between
    turns, so memory is bounded for conversations of any length. Parts follow each
    other within one partition. Null roles and texts are empty; a null id is a
    conversation like others; turns equal in ``order`` come by role and text, and
    repeated turns stay. Other columns are ignored; an empty table gives no rows.
    """
    key = turns.schema[conversation].dataType.simpleString()
    schema = f"`{conversation}` {key}, part int, formatted string, loss_spans array<struct<start: int, length: int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        texts: list[str] = []
        spans: list[dict] = []
        last, part, size, begun = None, 0, 0, False

        def close() -> None:
            rows.append((last, part, "".join(texts), list(spans)))
            texts.clear()
            spans.clear()

        def batch_of(kind: pa.DataType) -> pa.RecordBatch:
            ids, parts, formatted, loss = zip(*rows)
            rows.clear()
            return pa.record_batch([pa.array(ids, kind), pa.array(parts, pa.int32()), pa.array(formatted, pa.string()),
                                    pa.array(loss, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))],
                                   names=[conversation, "part", "formatted", "loss_spans"])

        kind = None
        for batch in slices(batches):
            kind = batch.column(0).type
            for own, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if begun and (own != last or size >= part_chars):
                    close()
                    part, size = (part + 1 if own == last else 0), 0
                last, begun = own, True
                formatted = format_turn(role or "", text or "")
                if role == LEARNED:
                    start = size + formatted.index(">") + 1
                    spans.append({"start": start, "length": size + len(formatted) - len("</turn>\n") - start})
                texts.append(formatted)
                size += len(formatted)
            if rows:
                yield batch_of(kind)
        if begun:
            close()
            yield batch_of(kind)

    ordered = turns.repartition(conversation).sortWithinPartitions(conversation, *order, "role", "text")
    return ordered.select(conversation, "role", "text").mapInArrow(run, schema)
