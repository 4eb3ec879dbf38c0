"""DataFrame -> DataFrame operators over the ledger and gateway traffic."""
