"""Run ``python -m tillbook.llm corpus <job> --input FOLDER [--output FOLDER] [options]``."""

from tillbook.cli import main
from tillbook.llm import queries

if __name__ == "__main__":
    main(areas={"corpus": [queries]})
