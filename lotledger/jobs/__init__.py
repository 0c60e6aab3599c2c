"""Batch jobs. Each computes its changes using ``lotledger.plans`` and writes them to the store in one commit."""
