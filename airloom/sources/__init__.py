"""Reading the call log and the warehouse tables, and writing tables back."""
