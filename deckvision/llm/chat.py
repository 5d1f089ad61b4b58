"""Chat formatting with minimum-cost role repair.

A finite-state automaton defines the valid role transitions. Each turn either starts a new message,
after the fewest empty messages that make the transition valid, or is merged into the previous one.
Either case may require relabelling the turn. Dynamic programming over the automaton's states finds
the minimum-cost sequence of repairs.

Each turn is a state-to-state cost matrix, and a sequence of turns is their min-plus product. A
conversation that is too long for one task is therefore split into pages, the minimum-cost path is
computed over the per-page products, and each page is repaired between its entry and exit states.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    lower,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckvision.llm.staging import store
from deckvision.operators.ordering import index_range_partitions
from deckvision.runtime import broadcast_if_small, map_batches

START_STATE = ""

_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "role", "text"]
_FORMATTED_SCHEMA = (
    "conv_id long, page long, messages array<struct<role: string, content: string>>, text string, "
    "n_merged long, n_relabelled long, n_inserted long, cost long, continues_message boolean, "
    "is_last_page boolean"
)


def _default_transitions() -> dict[str, tuple[str, ...]]:
    return {
        START_STATE: ("user", "system"),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "system": ("user",),
        "tool": ("assistant",),
    }


@dataclass(frozen=True)
class TurnRules:
    """Valid transitions from ``START_STATE`` and each role, valid final roles, and the cost of each
    repair. Ties between repairs of equal cost are broken in favour of roles listed earlier.
    """

    follows: Mapping[str, tuple[str, ...]] = field(default_factory=_default_transitions)
    endings: tuple[str, ...] = ("assistant",)
    merge_cost: int = 2
    insert_cost: int = 3
    relabel_cost: int = 4

    def __post_init__(self):
        if min(self.merge_cost, self.insert_cost, self.relabel_cost) < 1:
            raise ValueError("every repair must cost at least 1")


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator for merged turns; ChatML by default. ``reserved`` tokens
    are escaped with a space after their first character, so a turn cannot inject a message.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escape(self, text: str) -> str:
        return reduce(
            lambda acc, s: acc.replace(s, f"{s[0]} {s[1:]}"), self.reserved, text
        )


def format_conversations(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = 2048,
) -> DataFrame:
    """Repair and render ``turns`` (conv_id, turn, role, text); other columns are ignored.

    Returns one row per conversation and page of ``page_turns`` turns: conv_id, page (zero-based),
    messages, text, n_merged, n_relabelled, n_inserted and cost. Concatenating the page texts in
    order, through the page flagged is_last_page, gives the full text. Merged messages are unbounded
    in length and may span pages: continues_message flags a page whose first message continues the
    previous page's last message, separated by the template's joiner.

    Roles are lowercased and trimmed; null and unknown roles are relabelled. Null text is treated as
    empty, and long text is not truncated. Duplicate rows are removed. Turns with the same number
    are ordered by role and text, and null turn numbers sort last. Rows with a null conv_id belong
    to no conversation and are dropped. Empty input returns no rows.
    """
    automaton = _Automaton(rules)
    normalized = turns.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        col("turn").isNull().alias("is_unnumbered"),
        coalesce(col("turn").cast("long"), lit(0)).alias("turn"),
        coalesce(lower(trim("role")), lit("")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    turn_counts = normalized.groupBy("conv_id").count()
    long_conv_ids = broadcast_if_small(
        turn_counts.where(col("count") > page_turns).select("conv_id")
    )
    short_turns = normalized.join(long_conv_ids, "conv_id", "anti").withColumn(
        "page", lit(0).cast("long")
    )
    pages = _group_turns_by_page(short_turns, _TURN_SORT_COLUMNS).withColumns(
        {"entry": lit(0), "exit": lit(None).cast("int")}
    )
    if not long_conv_ids.isEmpty():
        long_turns = normalized.join(long_conv_ids, "conv_id", "semi")
        pages = pages.unionByName(
            _resolve_page_states(long_turns, automaton, page_turns)
        )
    return _map_rows(
        pages, lambda page: [_format_page(page, automaton, template)], _FORMATTED_SCHEMA
    )


def _group_turns_by_page(turns: DataFrame, columns: Sequence[str]) -> DataFrame:
    sorted_turns = sort_array(collect_set(struct(*columns)))
    pages = turns.groupBy("conv_id", "page").agg(sorted_turns.alias("turns"))
    output_cols = [
        col("turns")[name].alias(name) for name in ("role", "text") if name in columns
    ]
    return pages.select("conv_id", "page", *output_cols)


def _resolve_page_states(
    turns: DataFrame, automaton: "_Automaton", page_turns: int
) -> DataFrame:
    """Split long conversations into pages and compute each page's entry and exit states. The exit
    state of the last page is null."""
    partitioned = turns.distinct().repartitionByRange("conv_id", *_TURN_SORT_COLUMNS)
    indexed = index_range_partitions(
        partitioned, _TURN_SORT_COLUMNS, ["conv_id"], store
    )
    paged = indexed.withColumn("page", expr(f"ordinal DIV {page_turns}"))

    def compute_page_costs(page: dict) -> list[dict]:
        product = reduce(_min_plus_product, map(automaton.costs_of, page.pop("role")))
        return [page | {"costs": product.tolist()}]

    def find_boundary_states(conversation: dict) -> list[dict]:
        states = automaton.cheapest_path(
            list(map(np.array, conversation["costs"])), 0, None
        )
        bounds = zip([0, *states[:-1]], [*states[:-1], None], strict=True)
        return [
            {
                "conv_id": conversation["conv_id"],
                "page": page,
                "entry": entry_state,
                "exit": exit_state,
            }
            for page, (entry_state, exit_state) in enumerate(bounds)
        ]

    page_roles = _group_turns_by_page(paged, ["ordinal", "role"])
    page_costs = _map_rows(
        page_roles,
        compute_page_costs,
        "conv_id long, page long, costs array<array<double>>",
    )
    sorted_costs = sort_array(collect_list(struct("page", "costs")))["costs"].alias(
        "costs"
    )
    conv_costs = page_costs.groupBy("conv_id").agg(sorted_costs)
    states = _map_rows(
        conv_costs, find_boundary_states, "conv_id long, page long, entry int, exit int"
    )
    return _group_turns_by_page(paged, _TURN_SORT_COLUMNS).join(
        states, ["conv_id", "page"]
    )


def _map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch[start : start + 256].to_pylist()
                output_rows = [output_row for row in rows for output_row in func(row)]
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return map_batches(df, process_batches, schema)


def _format_page(page: dict, automaton: "_Automaton", template: ChatTemplate) -> dict:
    state, roles = page["entry"], automaton.roles
    path = automaton.cheapest_path(
        list(map(automaton.costs_of, page["role"])), state, page["exit"]
    )
    messages: list[tuple[str, list[str]]] = []
    text_parts, n_merged, n_inserted = [], 0, 0

    def start_message(role: str, content: str) -> None:
        is_first = not messages and not page["entry"]
        text_parts.append(
            ("" if is_first else template.closing) + template.opening.format(role=role)
        )
        text_parts.append(template.escape(content))
        messages.append((role, [content]))

    for content, next_state in zip(page["text"], path, strict=True):
        filler_roles = automaton.fillers[state][next_state]
        if filler_roles is None:
            messages = messages or [(roles[next_state], [])]
            messages[-1][1].append(content)
            text_parts.append(template.joiner + template.escape(content))
            n_merged += 1
        else:
            for role in filler_roles:
                start_message(role, "")
            start_message(roles[next_state], content)
            n_inserted += len(filler_roles)
        state = next_state
    if page["exit"] is None:
        for role in automaton.closers[state]:
            start_message(role, "")
        n_inserted += len(automaton.closers[state])
        text_parts.append(template.closing)

    n_relabelled = sum(
        role != roles[target] for role, target in zip(page["role"], path, strict=True)
    )
    rules = automaton.rules
    return {
        "conv_id": page["conv_id"],
        "page": page["page"],
        "messages": [(role, template.joiner.join(parts)) for role, parts in messages],
        "text": "".join(text_parts),
        "n_merged": n_merged,
        "n_relabelled": n_relabelled,
        "n_inserted": n_inserted,
        "cost": n_merged * rules.merge_cost
        + n_relabelled * rules.relabel_cost
        + n_inserted * rules.insert_cost,
        "continues_message": automaton.fillers[page["entry"]][path[0]] is None,
        "is_last_page": page["exit"] is None,
    }


class _Automaton:
    """Role-transition automaton. Each state is the current message's role; 0 is the start state.

    ``fillers[s][t]`` holds the roles of the empty messages inserted to transition from s to t, or
    None if the turn is merged. ``closers[s]`` holds those appended to end a conversation from s.
    """

    def __init__(self, rules: TurnRules):
        self.rules = rules
        self.roles = [
            START_STATE,
            *(role for role in rules.follows if role != START_STATE),
        ]
        paths_by_state = [self._routes(role) for role in self.roles]
        self.fillers = [
            [paths.get(role) for role in self.roles] for paths in paths_by_state
        ]
        self.closers = [
            self._closers(*pair)
            for pair in zip(self.roles, paths_by_state, strict=True)
        ]

        insert_counts = [
            [np.inf if path is None else len(path) for path in row]
            for row in self.fillers
        ]
        base_costs = np.array(insert_counts) * rules.insert_cost
        for state in range(1, len(self.roles)):
            if rules.merge_cost <= base_costs[state, state]:
                base_costs[state, state], self.fillers[state][state] = (
                    rules.merge_cost,
                    None,
                )
        self._unknown = base_costs + rules.relabel_cost
        self._known = {
            role: base_costs + rules.relabel_cost * (np.array(self.roles) != role)
            for role in self.roles[1:]
        }

    def _routes(self, source: str) -> dict[str, tuple[str, ...]]:
        """Map each role reachable from ``source`` to the intermediate roles on a shortest path."""
        paths = dict.fromkeys(self.rules.follows[source], ())
        queue = list(paths)
        for role in queue:
            for next_role in self.rules.follows[role]:
                if next_role not in paths:
                    paths[next_role] = (*paths[role], role)
                    queue.append(next_role)
        return paths

    def _closers(self, role: str, paths: dict[str, tuple[str, ...]]) -> tuple[str, ...]:
        if role in self.rules.endings:
            return ()
        candidates = [
            (*paths[ending], ending) for ending in self.rules.endings if ending in paths
        ]
        if not candidates:
            raise ValueError(f"no conversation can end after {role!r}")
        return min(candidates, key=len)

    def costs_of(self, role: str) -> np.ndarray:
        return self._known.get(role, self._unknown)

    def cheapest_path(
        self, cost_matrices: list[np.ndarray], entry_state: int, exit_state: int | None
    ) -> list[int]:
        """Return the state after each step of the minimum-cost (Viterbi) path. The path ends in
        ``exit_state`` or, if that is None, in the cheapest state including closing messages.
        """
        costs = np.where(np.arange(len(self.roles)) == entry_state, 0, np.inf)
        backpointers = []
        for matrix in cost_matrices:
            totals = costs[:, None] + matrix
            backpointers.append(totals.argmin(axis=0))
            costs = totals.min(axis=0)
        if exit_state is None:
            exit_state = np.argmin(
                costs + [len(c) * self.rules.insert_cost for c in self.closers]
            )
        path = [int(exit_state)]
        for predecessors in backpointers[:0:-1]:
            path.append(int(predecessors[path[-1]]))
        return path[::-1]


def _min_plus_product(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first[:, :, None] + second).min(axis=1)
