"""Entry point for ``python -m claimyard <job> ...``."""

from claimyard.cli import main

if __name__ == "__main__":
    main()
