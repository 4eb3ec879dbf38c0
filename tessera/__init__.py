"""tessera: Spark jobs for a ledger of product marking codes.

A marking code is the serialised identifier printed on one item. The ledger
(`codes`) holds every code issued to a product (`goods`); a gateway issues new
codes on request and acknowledges codes reported back after production.

The package keeps that ledger in step with the gateway as set-based Spark jobs
over all products at once:

* ``operators`` - DataFrame -> DataFrame building blocks (stock, upload,
  intake, reconcile, ledger health, exchange analytics).
* ``functions`` - column expressions: mark codec, reply-body validation,
  dense id assignment.
* ``sources`` - typed table readers and the gateway transport fan-out.
* ``plans`` - whole jobs: read tables, run operators, write outputs.
* ``streaming`` - Structured Streaming versions of the intake and reconcile jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
