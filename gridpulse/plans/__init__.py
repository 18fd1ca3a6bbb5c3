"""Jobs built from the operators: contract tables, risk index, reports."""
