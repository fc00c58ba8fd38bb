"""Arithmetic templates such as ``{0}*{1}**2-{0}``, turned into Spark expressions.

Templates use Python's operators and precedence. They are never executed: Python's ``ast`` module
reads them, and anything but arithmetic is rejected.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaselens.functions.cells import finite_or_null

_PLACEHOLDER_PATTERN = re.compile(r"\{(\d+)\}")


def _modulo(left: Column, right: Column) -> Column:
    """Return the remainder with the divisor's sign, as in Python."""
    remainder = F.try_mod(left, right)
    return F.when(F.signum(remainder) == -F.signum(right), remainder + right).otherwise(
        remainder
    )


_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: F.try_divide,
    ast.FloorDiv: lambda left, right: F.rint(
        F.try_divide(left - _modulo(left, right), right)
    ),
    ast.Mod: _modulo,
    ast.Pow: F.pow,
    ast.USub: operator.neg,
    ast.UAdd: lambda value: value,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
}
_FUNCTIONS = {
    "abs": F.abs,
    "exp": F.exp,
    "log": F.log,
    "log1p": F.log1p,
    "sqrt": F.sqrt,
}


def validate_placeholders(template: str, operand_count: int) -> None:
    """Raise ValueError unless the template uses exactly the placeholders ``{0}`` to ``{operand_count - 1}``."""
    indices = {int(index) for index in _PLACEHOLDER_PATTERN.findall(template)}
    if indices != set(range(operand_count)):
        raise ValueError(
            f"Formula {template!r} uses slots {sorted(indices)} but has {operand_count} columns"
        )


def evaluate_formula(template: str, operands: Sequence[Column]) -> Column:
    """Evaluate a template in double precision. Comparisons return 1 or 0.

    A missing operand, division by zero or a non-finite result returns null.
    """
    validate_placeholders(template, len(operands))
    bindings = {
        f"_slot{i}": F.nanvl(operand.cast("double"), F.lit(None))
        for i, operand in enumerate(operands)
    }

    def compile_node(node: ast.AST) -> Column:
        match node:
            case ast.Name(id=name) if name in bindings:
                return bindings[name]
            case ast.Constant(value=int() | float() as number):
                return F.lit(float(number))
            case ast.UnaryOp(op=op, operand=value) if type(op) in _OPERATORS:
                return _OPERATORS[type(op)](compile_node(value))
            case ast.BinOp(left=left, op=op, right=right) if type(op) in _OPERATORS:
                return _OPERATORS[type(op)](compile_node(left), compile_node(right))
            case ast.Compare(left=left, ops=[op], comparators=[right]) if (
                type(op) in _OPERATORS
            ):
                return _OPERATORS[type(op)](
                    compile_node(left), compile_node(right)
                ).cast("double")
            case ast.Call(func=ast.Name(id=name), args=[argument], keywords=[]) if (
                name in _FUNCTIONS
            ):
                return _FUNCTIONS[name](compile_node(argument))
        raise ValueError(
            f"Formula {template!r} is not plain arithmetic: {ast.unparse(node)}"
        )

    try:
        tree = ast.parse(
            _PLACEHOLDER_PATTERN.sub(
                lambda match: f"(_slot{int(match[1])})", template
            ).strip(),
            mode="eval",
        )
    except SyntaxError as error:
        raise ValueError(f"Formula {template!r} cannot be read: {error.msg}") from error
    return finite_or_null(compile_node(tree.body))
