"""Render pairs of a chosen and a rejected conversation for preference training.

A conversation is an array of structs with a `role` and a `text`. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import let

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The strings around each turn, by default those of ChatML, and the role that is trained."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """The turns as one string."""
        return F.array_join(F.transform(turns, lambda turn: self._whole(turn)), "")

    def loss_spans(self, turns: Column) -> Column:
        """Where the trained role's texts and end markers lie in `render(turns)`."""

        def span(turn: Column, reached: Column) -> Column:
            end = reached - len(self.after_turn)
            edges = (end - F.length(self._body(turn))).alias("start"), end.alias("end")
            return F.when(turn.role == self.trained_role, F.struct(*edges))

        ends = _prefix_sums(
            F.transform(turns, lambda turn: F.length(self._whole(turn)))
        )
        return F.filter(F.zip_with(turns, ends, span), lambda found: found.isNotNull())

    def _whole(self, turn: Column) -> Column:
        head = F.lit(self.before_role), turn.role, F.lit(self.after_role)
        return F.concat(*head, self._body(turn), F.lit(self.after_turn))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn.text, F.lit(self.end_of_turn))


def collect_conversations(turns: DataFrame) -> DataFrame:
    """From rows of `conv_id`, `turn`, `role` and `text`: one `conversation` per `conv_id`.

    Repeated rows count once and are combined before the shuffle, so a task holds no more than the
    training examples it renders. Turns are ordered by number, role and text, nulls first. Rows
    without a `conv_id` belong to no conversation.
    """
    distinct = (
        turns.select("conv_id", "turn", "role", "text")
        .dropna(subset="conv_id")
        .distinct()
    )
    in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    conversation = F.transform(in_order, lambda turn: turn.dropFields("turn"))
    return distinct.groupBy("conv_id").agg(conversation.alias("conversation"))


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace the conversations `chosen` and `rejected` with one prompt and two masked completions.

    - `prompt` renders the `n_prompt_turns` turns with which both begin, equal in role and text.
    - `chosen_completion` and `rejected_completion` render the rest of each.
    - `chosen_mask` and `rejected_mask` list the `[start, end)` code points of each completion that
      the loss covers. Headers and the turns of other roles lie outside them.
    - `trainable` says that both masks cover something. It is false for identical conversations.

    Every row is returned, repeated or not, and nothing is shuffled. A null conversation has no
    turns, a null role is `unknown` and a null text is empty. Columns of those names are replaced.
    """

    def formatted(chosen: Column, rejected: Column, shared: Column) -> Column:
        fields = {
            "n_prompt_turns": shared,
            "prompt": template.render(F.slice(chosen, 1, shared)),
        }
        for side, turns in zip(_SIDES, (chosen, rejected)):
            rest = F.slice(turns, shared + 1, F.size(turns) - shared)
            fields[f"{side}_completion"] = template.render(rest)
            fields[f"{side}_mask"] = template.loss_spans(rest)
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    chosen, rejected = map(_fill_conversation_nulls, _SIDES)
    row = let(
        _common_prefix_length(chosen, rejected),
        lambda shared: formatted(chosen, rejected, shared),
    )
    columns = F.inline(F.array(row))
    return (
        pairs.drop(*pairs.select(columns).columns)
        .select("*", columns)
        .drop(*_SIDES)
        .withColumn(
            "trainable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
        )
    )


def _fill_conversation_nulls(conversation: str) -> Column:
    def filled(turn: Column) -> Column:
        role = F.coalesce(turn.role, F.lit("unknown"))
        text = F.coalesce(turn.text, F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.coalesce(F.transform(conversation, filled), F.array())


def _common_prefix_length(first: Column, second: Column) -> Column:
    """The length of the longest common prefix of two conversations."""
    agreements = F.zip_with(first, second, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.array_append(agreements, False), False) - 1).cast("int")


def _prefix_sums(numbers: Column) -> Column:
    """Prefix sums by doubling; appending them one by one would take quadratic time."""

    def widen(sums: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda own, n: own + F.coalesce(F.get(sums, n - reach), F.lit(0))
        )

    steps = F.sequence(F.lit(0), F.length(F.bin(F.size(numbers))) - 1)
    return F.aggregate(steps, numbers, widen)
