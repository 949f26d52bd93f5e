"""DataFrame -> DataFrame operators of the alert pipeline. Each works on a batch
DataFrame and, where it makes sense, on a streaming one."""
