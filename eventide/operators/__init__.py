"""DataFrame-to-DataFrame operators.  Each works on a batch DataFrame and,
unless its docstring says otherwise, on a streaming one too."""
