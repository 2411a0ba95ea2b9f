"""Chat template compiler: parses source to an AST, folds constants and compiles to closures.

The language is the subset of Jinja that chat templates need:

* ``{{ expression }}`` outputs a value, and ``{# ... #}`` is a comment. A ``-`` just inside a tag
  strips the whitespace on that side.
* Statements are ``if``, ``elif`` and ``else``; ``set``; ``generation``, whose output is included in
  the loss mask; and one top-level ``for <name> in messages``. The loop body can access
  ``loop.index``, ``index0``, ``first``, ``last`` and ``length``, and its assignments are scoped to
  the current iteration.
* Expressions support strings, integers, lists, ``true``, ``false``, ``none``, ``a.b``, ``a[b]``,
  ``a | filter``, ``+ - % ~``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if b else c``.

Templates are sandboxed by construction: dot access is a dictionary lookup and never reads a Python
attribute, only registered filters can be called, and no source is passed to ``eval``. Because turns
share no state, any contiguous chunk of a conversation can be rendered independently.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from waymark.llm.template_syntax import (
    Apply,
    Conditional,
    Constant,
    Emit,
    Expression,
    Generation,
    If,
    Loop,
    Name,
    Set,
    Statement,
    TemplateError,
    parse,
)

Functions = Mapping[str, Callable]


def _as_text(value: object) -> str:
    return "" if value is None else str(value)


OPERATORS = {
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _as_text(left) + _as_text(right),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "[]": operator.getitem,
    "[,]": lambda *elements: elements,
}

FILTERS = {"length": len, "lower": str.lower, "trim": str.strip, "upper": str.upper}

# Exceptions raised when an operator or filter receives invalid operands.
EVALUATION_ERRORS = (ArithmeticError, LookupError, TypeError)


class Rendered(NamedTuple):
    """Rendered text and the code point spans produced by ``generation`` blocks."""

    text: str
    loss_spans: list[tuple[int, int]]


@dataclass
class _RenderState:
    """The conversation chunk being rendered and its accumulated output."""

    messages: Sequence[dict]
    before: int
    total: int
    parts: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    is_muted: bool = False


def fold_constants(
    body: Sequence[Statement], constants: dict, functions: Functions
) -> tuple[Statement, ...]:
    """Fold constant expressions, updating ``constants`` in place as variables are assigned.

    Also eliminates dead ``if`` branches and merges adjacent constant outputs.
    """
    folded: list[Statement] = []
    for statement in body:
        for node in _fold_statement(statement, constants, functions):
            match folded[-1:], node:
                case [Emit(Constant(left))], Emit(Constant(right)):
                    folded[-1] = Emit(Constant(_as_text(left) + _as_text(right)))
                case _:
                    folded.append(node)
    return tuple(folded)


def _fold_statement(
    node: Statement, constants: dict, functions: Functions
) -> Sequence[Statement]:
    match node:
        case Emit(value):
            return [Emit(_fold_expression(value, constants, functions))]
        case Set(name, value):
            value = _fold_expression(value, constants, functions)
            constants.pop(name, None)
            if isinstance(value, Constant):
                constants[name] = value.value
            return [Set(name, value)]
        case Generation(body):
            return [Generation(fold_constants(body, constants, functions))]
        case Loop(name, body):
            loop_constants = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            return [Loop(name, fold_constants(body, loop_constants, functions))]
        case If(test, body, otherwise):
            test = _fold_expression(test, constants, functions)
            if isinstance(test, Constant):
                return fold_constants(
                    body if test.value else otherwise, constants, functions
                )
            else_constants = dict(constants)
            branches = fold_constants(body, constants, functions), fold_constants(
                otherwise, else_constants, functions
            )
            for name in [
                k
                for k in constants
                if k not in else_constants or else_constants[k] is not constants[k]
            ]:
                del constants[name]
            return [If(test, *branches)]


def _fold_expression(
    node: Expression, constants: dict, functions: Functions
) -> Expression:
    match node:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Conditional():
            test, *branches = (
                _fold_expression(child, constants, functions) for child in node
            )
            return (
                branches[not test.value]
                if isinstance(test, Constant)
                else Conditional(test, *branches)
            )
        case Apply(name, arguments):
            if name not in functions:
                raise TemplateError(f"There is no filter {name!r}.")
            node = Apply(
                name,
                tuple(_fold_expression(a, constants, functions) for a in arguments),
            )
            if all(isinstance(argument, Constant) for argument in node.arguments):
                try:
                    return Constant(functions[name](*(a.value for a in node.arguments)))
                except EVALUATION_ERRORS:
                    # Defer the error to render time, since this branch may never run.
                    return node
    return node


def _compile_expression(
    node: Expression, functions: Functions
) -> Callable[[dict], object]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return operator.itemgetter(name)
        case Conditional():
            test_fn, then_fn, else_fn = (
                _compile_expression(child, functions) for child in node
            )
            return lambda scope: then_fn(scope) if test_fn(scope) else else_fn(scope)
        case Apply(name, arguments):
            function = functions[name]
            arg_fns = [_compile_expression(a, functions) for a in arguments]
            return lambda scope: function(*[arg_fn(scope) for arg_fn in arg_fns])


def _compile_block(
    body: Sequence[Statement], functions: Functions
) -> Callable[[dict, _RenderState], None]:
    steps = [_compile_statement(statement, functions) for statement in body]

    def run_block(scope: dict, state: _RenderState) -> None:
        for step in steps:
            step(scope, state)

    return steps[0] if len(steps) == 1 else run_block


def _compile_statement(
    node: Statement, functions: Functions
) -> Callable[[dict, _RenderState], None]:
    match node:
        case Emit(value):
            return _compile_emit(_compile_expression(value, functions))
        case Set(name, value):
            evaluate = _compile_expression(value, functions)
            return lambda scope, state: scope.update({name: evaluate(scope)})
        case If(test, body, otherwise):
            test_fn = _compile_expression(test, functions)
            then_fn = _compile_block(body, functions)
            else_fn = _compile_block(otherwise, functions)
            return lambda scope, state: (then_fn if test_fn(scope) else else_fn)(
                scope, state
            )
        case Generation(body):
            return _compile_generation(_compile_block(body, functions))
        case Loop(name, body):
            return _compile_loop(name, _compile_block(body, functions))


def _compile_emit(evaluate: Callable) -> Callable[[dict, _RenderState], None]:
    def emit(scope: dict, state: _RenderState) -> None:
        if not state.is_muted:
            state.parts.append(text := _as_text(evaluate(scope)))
            state.length += len(text)

    return emit


def _compile_generation(body: Callable) -> Callable[[dict, _RenderState], None]:
    def run_generation(scope: dict, state: _RenderState) -> None:
        start = state.length
        num_prior_spans = len(state.loss_spans)
        body(scope, state)
        if state.length > start:
            state.loss_spans[num_prior_spans:] = [(start, state.length)]

    return run_generation


def _compile_loop(name: str, body: Callable) -> Callable[[dict, _RenderState], None]:
    def run_loop(scope: dict, state: _RenderState) -> None:
        state.is_muted = False
        for index, message in enumerate(state.messages, state.before + 1):
            counters = {"index": index, "index0": index - 1, "length": state.total}
            boundary_flags = {"first": index == 1, "last": index == state.total}
            body(scope | {name: message, "loop": counters | boundary_flags}, state)
        state.is_muted = state.before + len(state.messages) < state.total

    return run_loop


class Template:
    """A compiled template. ``tree`` holds its AST after folding in ``constants``."""

    def __init__(
        self,
        source: str,
        constants: Mapping | None = None,
        filters: Functions | None = None,
    ) -> None:
        functions = FILTERS | dict(filters or {}) | OPERATORS
        self._constants = dict(constants or {})
        self.tree = fold_constants(parse(source), dict(self._constants), functions)
        self._run = _compile_block(self.tree, functions)

    def render(
        self, messages: Sequence[dict], before: int = 0, after: int = 0
    ) -> Rendered:
        """Render a conversation or a contiguous chunk of one.

        ``before`` and ``after`` count the messages preceding and following the chunk. Output before
        the loop is emitted only for the first chunk, and output after it only for the last, so the
        rendered chunks concatenate to the full conversation.
        """
        state = _RenderState(
            messages, before, before + len(messages) + after, is_muted=before > 0
        )
        try:
            self._run(dict(self._constants), state)
        except EVALUATION_ERRORS as error:
            raise TemplateError(
                f"The template cannot be rendered: {error!r}"
            ) from error
        return Rendered("".join(state.parts), state.loss_spans)
