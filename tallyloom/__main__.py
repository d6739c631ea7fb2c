"""Run a job: ``python -m tallyloom --help``."""

from tallyloom.cli import main

if __name__ == "__main__":
    main()
