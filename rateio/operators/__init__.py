"""DataFrame transformations that turn sheet rows into records, contracts and ledgers, and validate the results."""
