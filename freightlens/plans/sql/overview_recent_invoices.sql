SELECT i.id, i.invoice_number, i.customer, i.total, i.status, i.issue_date, i.due_date
FROM invoices i WHERE i.issue_date >= DATE '2024-01-01' AND i.issue_date <= DATE '2024-12-31' ORDER BY i.issue_date DESC, i.id DESC LIMIT 5
