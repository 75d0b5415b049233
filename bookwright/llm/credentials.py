"""Scanning for credentials, whose parts vouch for each other.

A working credential has several parts: who (an identifier), the proof (a secret) and where (an
endpoint). Some forms are telling enough to be reported alone. Others, such as a short password or
a web address, are everywhere; they are reported only when an interval join finds a complementary
part nearby and in the same scope. Only built-in SQL functions are used, and no result or
intermediate table holds the text of a secret.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from bookwright.llm.offsets import exclusive_prefix_sum
from bookwright.llm.text import select_id_and_text
from bookwright.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialPattern(NamedTuple):
    """A ``kind`` of credential part: the leftmost, non-overlapping matches of ``pattern``.

    A match stays on one line, and counts only if ``confirm`` is found in it. ``clues`` spare the
    search in texts that hold none of these strings. A ``weak`` part is never reported alone.
    """

    kind: str
    role: str
    pattern: str
    confirm: str = ""
    clues: tuple[str, ...] = ("",)
    weak: bool = False


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT_OPERATORS = (":", "=")

PARTS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}+",
        confirm=rf"^\w+{_ASSIGNMENT}{_VALUE}{{12}}",
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", clues=("AKIA",)),
    CredentialPattern("hex", SECRET, "[0-9a-f]{16,}"),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(user(_?name)?|login|uid|(client|account|app|key)_?id){_ASSIGNMENT}[\w@.-]{{3,}}",
        clues=_ASSIGNMENT_OPERATORS,
        weak=True,
    ),
    CredentialPattern(
        "password",
        SECRET,
        rf"""(?i)(pass(word|wd|phrase)|pwd|secret|token|api_?key){_ASSIGNMENT}[^\s"',;]{{4,}}""",
        clues=_ASSIGNMENT_OPERATORS,
        weak=True,
    ),
    CredentialPattern(
        "userinfo",
        SECRET,
        r"(?<=://)[^\s/:@]+:[^\s/@]+(?=@)",
        clues=("://",),
        weak=True,
    ),
    CredentialPattern(
        "random",
        SECRET,
        "[A-Za-z0-9+/]{32,}",
        confirm="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        r"""\b[a-z][a-z0-9+]{1,15}://[^\s/?#"'<>]+""",
        clues=("://",),
        weak=True,
    ),
    CredentialPattern(
        "server",
        ENDPOINT,
        rf"(?i)(host(name)?|server|endpoint){_ASSIGNMENT}[\w-]+\.[\w.-]+(:\d+)?",
        clues=_ASSIGNMENT_OPERATORS,
        weak=True,
    ),
)

# A scope ends at a blank line, and before a section header of a configuration file.
_SCOPE_BREAK = r"\n(?=[\x20\t\r]*\n|\[)"


def _select_by_part(values: Sequence[Column]) -> Column:
    """The one of ``values`` that belongs to the row's ``part``; the others are not evaluated."""
    return coalesce(
        *[when(col("part") == index, each) for index, each in enumerate(values)]
    )


def _find_candidates(docs: DataFrame, parts: Sequence[CredentialPattern]) -> DataFrame:
    """Every confirmed match with its ``part`` number, ``start``, ``end`` and ``scope``.

    SQL gives the matches and the gaps between them, but no offsets; those are running sums.
    """
    text = col("text")

    def matches(part: CredentialPattern) -> Column:
        has_clue = array_contains(array(*map(text.contains, part.clues)), True)
        return when(has_clue, regexp_extract_all(text, lit(part.pattern), 0))

    searched = select_id_and_text(docs).select(
        "*", posexplode(array(*map(matches, parts))).alias("part", "matches")
    )
    gaps = _select_by_part([split(text, part.pattern) for part in parts])
    pieces = searched.filter(size("matches") > 0).select(
        "doc_id",
        "part",
        posexplode(arrays_zip(gaps.alias("gaps"), "matches")).alias("number", "piece"),
    )
    gap = col("piece.gaps")
    match = col("piece.matches")
    measured = pieces.filter(match.isNotNull()).select(
        "doc_id",
        "part",
        "number",
        length(gap).alias("gap"),
        length(match).alias("length"),
        regexp_count(gap, lit(_SCOPE_BREAK)).alias("breaks"),
        _select_by_part([match.rlike(part.confirm) for part in parts]).alias(
            "confirmed"
        ),
    )

    def so_far(value: Column) -> Column:
        return exclusive_prefix_sum(value, ["doc_id", "part"], ["number"]) + value

    end = so_far(col("gap") + col("length"))
    placed = measured.distinct().withColumns(
        {"start": end - col("length"), "end": end, "scope": so_far(col("breaks"))}
    )
    return placed.filter("confirmed").select("doc_id", "part", "start", "end", "scope")


def _link_candidates(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Add the roles of each candidate's ``partners``, and whether a strong part has ``covered`` it.

    Spans are joined through the cells of ``max_gap`` characters that they touch. Only a few fit
    into one cell, so the work is linear even in a file of nothing but keys.
    """

    def in_cells(reach: int, name: str) -> DataFrame:
        first = col("start") - reach
        last = col("end") + reach
        cells = sequence(floor(first / max_gap), floor(last / max_gap))
        span = struct("start", "end", "part", "role", "weak").alias(name)
        return candidates.select("doc_id", "scope", explode(cells).alias("cell"), span)

    one, other = col("one"), col("other")
    is_near = (other.start <= one.end + max_gap) & (one.start <= other.end + max_gap)
    # Every span meets itself, so none is lost in the inner join.
    pairs = in_cells(0, "one").join(
        in_cells(max_gap, "other"), ["doc_id", "scope", "cell"]
    )
    complements = (one.role == SECRET) != (other.role == SECRET)
    covers = ~other.weak & (other.start <= one.start) & (one.end <= other.end)
    linked = (
        pairs.filter(is_near)
        .groupBy("doc_id", "one")
        .agg(
            sort_array(collect_set(when(complements, other.role))).alias("partners"),
            bool_or(covers).alias("covered"),
        )
    )
    return linked.select("doc_id", "one.*", "partners", "covered")


def find_credentials(
    docs: DataFrame, parts: Sequence[CredentialPattern] = PARTS, max_gap: int = 200
) -> DataFrame:
    """One row for each reported span: ``doc_id``, ``kind``, ``role``, ``start`` and ``end``.

    Offsets count code points, and the end is exclusive. ``partners`` lists the complementary roles
    within ``max_gap`` characters in the same scope: a secret complements an identifier or an
    endpoint, and the reverse. A ``weak`` span is reported if it has a partner and does not lie
    within a strong span. Spans of different kinds may overlap.

    Texts are searched to their end; null and empty ones give no row, and neither does a row without
    ``doc_id``. A repeated row gives its spans once. Other columns are ignored.
    """
    described = {
        field: lit([getattr(part, field) for part in parts])[col("part")]
        for field in ("kind", "role", "weak")
    }
    candidates = materialize(
        _find_candidates(docs, parts), "credential-parts"
    ).withColumns(described)
    is_vouched_for = (size("partners") > 0) & ~col("covered")
    reported = _link_candidates(candidates, max_gap).filter(
        ~col("weak") | is_vouched_for
    )
    return reported.select(
        "doc_id",
        described["kind"].alias("kind"),
        "role",
        "start",
        "end",
        "weak",
        "partners",
    )
