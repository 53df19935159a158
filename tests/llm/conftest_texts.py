"""A long made-up text."""

LONG = " ".join(f"w{i % 977}x{i}" + ("\n" if i % 50 == 0 else "") for i in range(60_000))
