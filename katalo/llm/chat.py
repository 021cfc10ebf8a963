"""Chat records of many layouts in one template, in built-in Spark functions only.

The field paths that a record has are hashed to its schema fingerprint. The
fingerprint selects a declarative mapping, which says where the record keeps
its turns; a record with fields of several layouts gets one that it has all
fields of. All turns are then written in one template whose marks cannot occur
in a text, so the output can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from katalo.operators.project import evaluate_once

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """How one kind of record keeps its turns.

    ``paths`` are the JSON paths whose presence makes up its fingerprint. Turns
    come from the list at ``items`` with the given ``role`` and ``text``
    fields, or, without ``items``, from one ``(role, path)`` after another.
    """

    paths: tuple[str, ...]
    items: str = ""
    role: str = "role"
    text: str = "content"
    turns: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def read(self, record: Column) -> Column:
        if not self.items:
            return F.array(*(F.struct(F.lit(role).alias("role"), F.try_variant_get(record, path, "string").alias("text"))
                             for role, path in self.turns)).cast(TURNS)
        items = F.try_variant_get(record, self.items, f"array<struct<`{self.role}`: string, `{self.text}`: string>>")
        name = lambda role: F.coalesce(*(F.when(role == old, new) for old, new in self.roles), role)
        return F.transform(items, lambda t: F.struct(name(t[self.role]).alias("role"), t[self.text].alias("text"))).cast(TURNS)


LAYOUTS = {
    "messages": Layout(("$.messages[0].role",), "$.messages"),
    "conversations": Layout(("$.conversations[0].from",), "$.conversations", "from", "value",
                            roles=(("human", "user"), ("gpt", "assistant"))),
    "prompt": Layout(("$.prompt", "$.response"), turns=(("user", "$.prompt"), ("assistant", "$.response"))),
    "completion": Layout(("$.prompt", "$.completion"), turns=(("user", "$.prompt"), ("assistant", "$.completion"))),
    "instruction": Layout(("$.instruction", "$.output"), turns=(("user", "$.instruction"), ("assistant", "$.output"))),
    "instruction_input": Layout(("$.instruction", "$.input", "$.output"),
                                turns=(("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
}


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_sort(paths))


def canonical_turns(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """Replace the JSON column ``record`` by ``layout`` and ``turns``, a list of (role, text).

    Fields that no layout names are ignored. Of several layouts whose paths are
    all there, one with a list of turns goes first, then the one with the most
    paths. A record that is null, no JSON or
    of no known layout stays, with a null ``layout`` and no turns. Missing and
    null roles and texts are empty.
    """
    known = sorted({p for layout in layouts.values() for p in layout.paths})
    record = F.col("parsed record")
    present = F.array_compact(F.array(*(F.when(F.try_variant_get(record, p, "variant").isNotNull(), F.lit(p)) for p in known)))
    ranked = sorted(layouts.items(), key=lambda named: (not named[1].items, -len(named[1].paths)))
    paths = lambda layout: F.array(*map(F.lit, layout.paths))
    layout = F.coalesce(*(F.when(F.col("fingerprint") == _fingerprint(paths(v)), F.lit(k)) for k, v in layouts.items()),
                        *(F.when(F.size(F.array_except(paths(v), "present paths")) == 0, F.lit(k)) for k, v in ranked))
    turns = F.coalesce(*(F.when(F.col("layout") == k, v.read(record)) for k, v in layouts.items()), F.array().cast(TURNS))
    filled = F.transform(turns, lambda t: F.struct(*(F.coalesce(t[c], F.lit("")).alias(c) for c in ("role", "text"))))
    parsed = evaluate_once(records.withColumnRenamed("record", "raw record"), **{"parsed record": F.try_parse_json("raw record")})
    found = evaluate_once(parsed, **{"present paths": present})
    return (evaluate_once(found, fingerprint=_fingerprint(F.col("present paths"))).withColumn("layout", layout)
            .withColumn("turns", filled).drop("raw record", "parsed record", "present paths", "fingerprint"))


def _escaped(text: Column) -> Column:
    """Texts without ``<|``: whatever could become or be taken for it gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def formatted(turns: Column) -> Column:
    """A conversation in the template, as segments in order with their loss mask.

    The segments' texts joined are the formatted conversation. ``loss`` marks
    those that a model is trained on: every assistant text, without the marks
    around it.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
        segment(_escaped(t["text"]), t["role"] == TRAINED_ROLE), segment(F.lit(CLOSE), F.lit(False)))))


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_back(text: Column) -> Column:
    """The turns of a formatted conversation."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda p: p != "")
    role = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.substring(role(p), F.lit(len(OPEN) + 1), F.length(p))).alias("role"),
        _unescaped(F.substring(p, F.length(role(p)) + 2, F.length(p))).alias("text")))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask as it was before formatting, joined without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescaped(s["text"])), "")


def format_chats(records: DataFrame) -> DataFrame:
    """Format JSON ``record``s of any known layout: adds ``layout``, ``segments`` and ``formatted``, keeps other columns."""
    turns = canonical_turns(records)
    done = evaluate_once(turns, segments=formatted(F.col("turns"))).drop("turns")
    return done.withColumn("formatted", joined(F.col("segments")))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format all records and sum up what the output holds, read back from it.

    ``records`` has ``conv_id`` and ``record``. Returns per row: ``conv_id``,
    ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed per
    turn), ``loss_chars`` and ``loss_sha256`` of the text under the loss mask,
    ``formatted_chars`` and ``layout``.
    """
    done = evaluate_once(format_chats(records), output=F.col("formatted"))
    read = evaluate_once(done, turns=read_back(F.col("output")), trained=trained_text(F.col("segments")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("output").cast("long").alias("formatted_chars"), "layout")


def grouped_turns(conversations: DataFrame) -> DataFrame:
    """Rows of single turns (``conv_id``, ``turn``, ``role``, ``text``) as ``conv_id`` and its ordered list ``turns``.

    Null roles and texts are empty; repeated rows stay repeated.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    return (conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))))
