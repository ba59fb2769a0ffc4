"""Detection of licence texts and notices in documents."""
