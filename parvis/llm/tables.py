"""Tables that the operators write for themselves in the shared checkpoint folder."""

from parvis.session import written

__all__ = ["written"]
