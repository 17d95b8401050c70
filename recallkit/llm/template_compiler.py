"""Apply constant folding to a chat template and compile the resulting syntax tree into closures."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from recallkit.llm.template_syntax import (
    FILTERS,
    OPERATORS,
    Apply,
    Block,
    Conditional,
    Constant,
    Field,
    TemplateError,
    parse,
)

_FUNCTIONS = {
    name: function for level in OPERATORS for name, function in level.items()
} | FILTERS
_FUNCTIONS["list"] = lambda *items: items


@dataclass(frozen=True)
class CompiledTemplate:
    """Writers for the text before the message loop, for each turn, and after the loop.

    Each writer takes a turn's fields and an output list, to which it appends (text, in_loss_mask) pairs.
    """

    opening: Callable[[Mapping, list], None]
    turn: Callable[[Mapping, list], None]
    closing: Callable[[Mapping, list], None]


def compile_template(
    source: str, constants: Mapping[str, object], escape: Callable[[str], str]
) -> CompiledTemplate:
    """Compile a template. Literal text and constants are emitted verbatim; all other values go through `escape`."""
    nodes = fold(parse(source, constants)).nodes
    loop_idx = next(
        (
            i
            for i, node in enumerate(nodes)
            if isinstance(node, Block) and node.kind == "for"
        ),
        None,
    )
    if loop_idx is None:
        raise TemplateError(
            "a template needs a loop over the messages at its top level"
        )
    sections = nodes[:loop_idx], nodes[loop_idx].nodes, nodes[loop_idx + 1 :]
    return CompiledTemplate(
        *(_compile_writer(Block(section), False, escape) for section in sections)
    )


def fold(node):
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literals."""
    match node:
        case Apply(name, operands):
            operands = tuple(map(fold, operands))
            if not all(isinstance(operand, Constant) for operand in operands):
                return Apply(name, operands)
            try:
                return Constant(
                    _FUNCTIONS[name](*(operand.value for operand in operands))
                )
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(f"cannot apply {name}: {error}") from error
        case Conditional(test, then, otherwise):
            test = fold(test)
            if isinstance(test, Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Block(nodes, kind):
            merged = []
            for fragment in (
                fragment for child in nodes for fragment in _pieces(fold(child))
            ):
                if (
                    merged
                    and isinstance(fragment, Constant)
                    and isinstance(merged[-1], Constant)
                ):
                    merged[-1] = Constant(f"{merged[-1].value}{fragment.value}")
                elif fragment != Constant(""):
                    merged.append(fragment)
            return Block(tuple(merged), kind)
    return node


def _pieces(node) -> list:
    """Flatten plain blocks and concatenations, so that literals are not escaped along with dynamic values."""
    match node:
        case Block(parts, None) | Apply("~" | "+", parts) if _is_text(node):
            return [fragment for part in parts for fragment in _pieces(part)]
    return [node]


def _is_text(node) -> bool:
    match node:
        case Block() | Constant(str()) | Field("role" | "content") | Apply("~"):
            return True
        case Apply("+" | "and" | "or", operands):
            return all(map(_is_text, operands))
        case Conditional(_, then, otherwise):
            return _is_text(then) and _is_text(otherwise)
    return isinstance(node, Apply) and node.name in FILTERS and node.name != "length"


def _compile_writer(
    node, in_loss_mask: bool, escape: Callable[[str], str]
) -> Callable[[Mapping, list], None]:
    match node:
        case Constant(value):
            literal = (str(value), in_loss_mask)
            return lambda turn, out: out.append(literal)
        case Conditional(test, then, otherwise):
            predicate = _compile_expression(test)
            write_then = _compile_writer(then, in_loss_mask, escape)
            write_else = _compile_writer(otherwise, in_loss_mask, escape)
            return lambda turn, out: (
                write_then(turn, out) if predicate(turn) else write_else(turn, out)
            )
        case Block(_, "for"):
            raise TemplateError("a template may have only one loop, at its top level")
        case Block(nodes, kind):
            writers = [
                _compile_writer(child, in_loss_mask or kind == "generation", escape)
                for child in nodes
            ]

            def write_all(turn: Mapping, out: list) -> None:
                for write in writers:
                    write(turn, out)

            return write_all
        case Apply("~" | "+") if _is_text(node):
            return _compile_writer(fold(Block((node,))), in_loss_mask, escape)
    value = _compile_expression(node)
    return lambda turn, out: out.append((escape(str(value(turn))), in_loss_mask))


def _compile_expression(node) -> Callable[[Mapping], object]:
    match node:
        case Constant(value):
            return lambda turn: value
        case Field(name):
            return lambda turn: turn[name]
        case Conditional(test, then, otherwise):
            predicate, eval_then, eval_else = map(
                _compile_expression, (test, then, otherwise)
            )
            return lambda turn: eval_then(turn) if predicate(turn) else eval_else(turn)
    function = _FUNCTIONS[node.name]
    operands = list(map(_compile_expression, node.operands))
    return lambda turn: function(*(operand(turn) for operand in operands))
