-- base: drinks
SELECT first_name, last_name, contact_id, label, method_of_payment FROM billable
