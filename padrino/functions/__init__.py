"""Column expressions shared by the operators."""

from padrino.functions.text import norm_key, full_name, render_template
from padrino.functions.time import as_of_literal, local_now, to_local, known_zone, state_ladder
from padrino.functions.payloads import json_text

__all__ = [
    "norm_key",
    "full_name",
    "render_template",
    "as_of_literal",
    "local_now",
    "to_local",
    "known_zone",
    "state_ladder",
    "json_text",
]
