"""DataFrame transformations for bank reports, ledger operations and data maintenance."""
