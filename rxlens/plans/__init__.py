"""Plan-shaping helpers: size-checked broadcasts and iterative graph walks."""
