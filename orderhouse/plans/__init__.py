"""Load plans: idempotent jobs that write to the warehouse tables."""
