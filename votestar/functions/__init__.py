"""Column expressions used throughout the package (all built-in, JVM-side)."""

from votestar.functions.parsing import (
    is_numeric_text,
    parse_number,
    parse_vote_count,
    stamp,
    zero_pad,
)
from votestar.functions.cpf import cpf_check_ok, cpf_normalize, voter_number

__all__ = [
    "cpf_check_ok",
    "cpf_normalize",
    "is_numeric_text",
    "parse_number",
    "parse_vote_count",
    "stamp",
    "voter_number",
    "zero_pad",
]
