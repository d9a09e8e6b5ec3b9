"""DataFrame-based graph of customers, accounts and merchants, with graph algorithms implemented as joins."""
